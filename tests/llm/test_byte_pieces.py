"""Characters outside a vocabulary that has a piece for every byte."""

from tokenizers import Tokenizer, models, pre_tokenizers

from tickwise.llm.encoding import tokenizer_path
from tickwise.llm.piece_counts import count_pieces, read_vocabulary

TEXTS = ["a\n\n\nb", "鬱鬱鬱", "a 鬱\n鬱 b", "𓀀𓀁 end", "plain words", " ", ""]


def test_unknown_characters_count_as_their_bytes(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    spelled = [(f"<0x{x:02X}>", 0.0) for x in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *spelled, *read_vocabulary(path)], unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    found = count_pieces(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), path)
    counts = [r.n_pieces for r in found.orderBy("doc_id").collect()]
    assert counts == [len(exact.encode(x).ids) for x in TEXTS]
    assert counts[:2] == [5, 10]
