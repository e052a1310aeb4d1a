"""Numbers of tokens that a unigram tokenizer would make, without making them.

The best segmentation of a word has the highest sum of piece scores.  An Aho-Corasick automaton
lists the vocabulary pieces that end at each character, and the search keeps only the best
score and its number of pieces.  The rules are those of the `tokenizers` library's unigram
model behind its space-marking splitter: a word begins with the mark of the space before it; of
equal scores the one whose last piece starts first wins; a character that is no piece costs
ten below the lowest score, and counts as its bytes or, in a vocabulary without byte pieces, as
one token together with its unknown neighbours.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.llm.words import LONGEST_REMEMBERED, by_bytes, worker_cache

UNKNOWN_PENALTY = 10.0
SPACE = "▁"
#: Words whose counts a worker remembers; it starts afresh when there are more.
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece vocabulary file with their scores, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=file)
    return [(processor.id_to_piece(i), processor.get_score(i)) for i in range(processor.get_piece_size())]


def split_words(text: str) -> list[str]:
    """Words with the mark of the space before them; a text gets a mark in front unless it starts with a space."""
    marked = text.replace(" ", SPACE)
    return re.findall(f"{SPACE}[^{SPACE}]*", marked if marked.startswith(SPACE) else SPACE + marked) if text else []


class PieceCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.bytes = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def count(self, word: str) -> int:
        best, count, unknown = [0.0], [0], [False]
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        for end, pieces in enumerate(ends):
            pieces.sort(reverse=True)
            if not pieces or pieces[-1][0] > 1:
                pieces.append((0, self.unknown))
            top, taken = max((best[end + 1 - (length or 1)] + score, length) for length, score in pieces)
            best.append(top)
            unknown.append(not taken)
            if taken:
                count.append(count[end + 1 - taken] + 1)
            else:
                count.append(count[end] + (len(word[end].encode()) if self.bytes else not unknown[end]))
        return count[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text_col: str = "text") -> DataFrame:
    """`docs` with n_tokens, a long; an existing column of that name is replaced.  Null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    version = str(hash(tuple(vocabulary)))

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept, counter = worker_cache("unigram", version), PieceCounter(shared.value)
        for batch in batches:
            found = []
            for texts in by_bytes(batch.to_pylist()):
                if len(kept) > REMEMBERED_WORDS:
                    kept.clear()
                for words in map(split_words, texts):
                    for word in {w for w in words if len(w) <= LONGEST_REMEMBERED}.difference(kept):
                        kept[word] = counter.count(word)
                    found.append(sum(kept[w] if w in kept else counter.count(w) for w in words))
            yield pa.array(found, pa.int64())

    return docs.withColumn("n_tokens", F.arrow_udf(counts, "long")(F.col(text_col)))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has for the unigram reading of a vocabulary of 32,000 pieces."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "text")
    return count_tokens(docs, vocabulary).drop("text")
