"""Readers: lake layers, topics and the warehouse."""

from tickwise.sources.lake import LakeLayers, read_layer, read_layers
from tickwise.sources.topics import TopicSource, read_topic, read_topic_stream
from tickwise.sources.warehouse import read_warehouse_table

__all__ = [
    "LakeLayers",
    "TopicSource",
    "read_layer",
    "read_layers",
    "read_topic",
    "read_topic_stream",
    "read_warehouse_table",
]
