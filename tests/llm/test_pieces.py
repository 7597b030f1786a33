"""SentencePiece encoding against the public library, and back."""

import os
from itertools import product

import pytest
import sentencepiece
from text_rows import documents, odd_documents

from ledgerflow.llm import pieces
from ledgerflow.llm.jobs import PIECE_MODEL, piece_transducer


@pytest.fixture(scope="module")
def transducer():
    return piece_transducer()


def test_same_ids_as_the_library(spark, data_root, transducer):
    public = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = ["", " ", "  a  b ", "\n\n\tx", "▁ a▁", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "\U0001f600é中\x00", "<s> </s> <0x41>"]
    texts = [r.text or "" for r in docs.select("text").collect()] + odd
    for text in texts:
        assert transducer.encode(text).tolist() == public.encode(text), text[:80]
        assert transducer.decode(transducer.encode(text)) == text.replace("▁", " ")


def test_lightest_path_of_a_unigram_model():
    names, scores = ["<unk>", "a", "b", "ab", "ba", "aba", "▁"], [0, -2.0, -2.5, -3.0, -2.1, -6.0, -1.0]
    own = pieces.PieceTransducer([*names, *(f"<{i}>" for i in range(256))], [*scores, *[0.0] * 256], list(range(7, 263)), False, frozenset([0]), False)

    def best(text):
        if not text:
            return 0.0
        return min((best(text[len(p):]) - s for p, s in zip(names[1:], scores[1:], strict=True) if text.startswith(p)))

    for text in map("".join, product("ab", repeat=6)):
        assert abs(sum(-scores[i] for i in own.encode(text)) - best(text)) < 1e-9
    assert own.decode(own.encode("aéb")) == "aéb"


def test_documents_round_trip(spark, transducer):
    docs = odd_documents(spark)
    encoded = pieces.encode_documents(docs, transducer)
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in encoded.collect())
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded, transducer).collect()}
    assert back[1] == back[2] == "" and back[5] == "same words here" and len(back[7]) == 250_000
    assert pieces.encode_documents(documents(spark, ["x"]).where("false"), transducer).count() == 0


def test_model_with_a_normalizer(spark, data_root, scratch):
    """The sample model with another model's character map and white-space rules, against the public library."""
    from sentencepiece import sentencepiece_model_pb2

    model, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        model.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    path = os.path.join(scratch, "normalizing.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    public, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_transducer(path)
    texts = ["", "  ", " ①  ﬁne\t été ", "ｆｕｌｌ　ｗｉｄｔｈ", "a​b\x07c \n", "한글 한", "½ ™ …", "x  y"]
    texts += [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    for text in texts:
        assert own.encode(text).tolist() == public.encode(text), text[:80]


def test_words_are_forgotten_after_a_generation(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 2)
    transducer = pieces.PieceTransducer(list("▁abcd"), [0.0] * 5, [], merges=False)
    seen = [transducer.encode(text).tolist() for text in ("a b c", "a d", "a b c")]
    assert seen == [[0, 1, 0, 2, 0, 3], [0, 1, 0, 4], [0, 1, 0, 2, 0, 3]]
    assert len(transducer.words) + len(transducer.older_words) <= 4 and transducer.older_words
