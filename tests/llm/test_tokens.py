"""Token files hold what the tokenizer returns; token counts equal the unigram model's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from corpus_rows import docs, row

from tillstat.llm.token_counts import count_tokens, read_vocabulary
from tillstat.llm.token_files import _encoder, read_token_files, write_token_files

ODD = [None, "", "  a  b", "\n\n x\n", "▁▁a", "日本語 テスト", "a\tb", "😀😀 x", "x" * 300, "é İstanbul", "it's 'tis, (so)!? <|endoftext|>. a\x1cb", "Hello, WORLD... 3.14", "word " * 3000]
# Letters that normalization splits into a letter and a mark, among and before others.
ODD += ["one \u09b9\u09df two \u09b9\u09df. three", "\u0958\u0932\u092e, \u0a36\u0a30\u0a2e \ufb2a\ufb4b four"]

# Special tokens are matched by case; some capitals and marks join only in one case.
ODD += ["a <|ENDOFTEXT|> b <|endoftext|> C<|StartOfText|>", "H\u0331 h\u0331 \u0391\u03a3 \u0130x I\u0307", "\u00c5NGSTR\u00d6M \u00b5 \u00aa\u00df\u00a0\u00c9t\u00e9", "It'S word&&& WORD,*** 'S &&& x<|", "A\u030a\u00c5."]


def texts():
    r = random.Random(2)
    return ODD + ["".join(r.choice(" abT\nthe的😀▁.,'") for _ in range(40)) for _ in range(200)]


@pytest.mark.parametrize("wide", [False, True])
def test_files_round_trip(spark, tmp_path, wide):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = list(zip(random.Random(3).sample(range(10**6), len(texts())), texts()))
    write_token_files(docs(spark, [row(*x) for x in rows]), f"file://{tmp_path}/out", file, wide)
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, f"file://{tmp_path}/out").collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for i, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, ids), text
        start += len(ids)


def test_null_ids_repeats_and_empty_table(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs(spark, [row(None, "a"), row(4, "b"), row(4, "b")]), f"file://{tmp_path}/some", file)
    assert [r["doc_id"] for r in read_token_files(spark, f"file://{tmp_path}/some").orderBy("start").collect()] == [None, 4, 4]
    write_token_files(docs(spark, []), f"file://{tmp_path}/none", file)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_words_are_encoded_once_whatever_their_case_and_ending(monkeypatch):
    import tokenizers

    given, loaded, real = [], [], tokenizers.Tokenizer

    class Recorded:
        def __init__(self, file):
            loaded.append(file)
            self.tokenizer = real.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

        from_file = classmethod(lambda cls, file: cls(file))

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split())
            return self.tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorded)
    first, second = (_encoder("recorded", "<u2")([text, ""]) for text in ("Tide tide, TIDE&&&", "tide&&& Tide,"))
    assert first[0][:2] == second[0][:2] and first[1] == second[1] == b""
    assert sorted(given) == ["&&&", ",", "tide"]
    assert loaded == ["recorded"]


def test_counts_equal_the_unigram_model(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ties = [("<unk>", 0.0), ("▁", -1.5), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.5), ("▁ab", -3.5), ("t", -0.5)]
    table = docs(spark, [row(i, t) for i, t in enumerate(texts())])
    for vocabulary, has_bytes in ((pieces, True), (ties, False)):
        model = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=has_bytes))
        model.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
        counted = count_tokens(table, vocabulary).collect()
        assert [r["n_tokens"] for r in counted] == [len(model.encode(r["text"] or "").ids) for r in counted]
    assert count_tokens(docs(spark, []), ties).count() == 0
