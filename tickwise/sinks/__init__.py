"""Writers: lake layers, warehouse tables, search index and topics."""

from tickwise.sinks.lake import overwrite_parquet
from tickwise.sinks.search import deliver_bulk, search_documents
from tickwise.sinks.topics import publish_messages
from tickwise.sinks.warehouse import overwrite_warehouse_table

__all__ = [
    "deliver_bulk",
    "overwrite_parquet",
    "overwrite_warehouse_table",
    "publish_messages",
    "search_documents",
]
