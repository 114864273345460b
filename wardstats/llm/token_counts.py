"""Token counts under a unigram model, with one forward pass per shared prefix.

Texts are split into pre-tokens (words with their leading space, numbers, signs, white space). Distinct
pre-tokens form a trie of bytes. The best segmentation of a prefix into vocabulary pieces doesn't depend on
what follows, so it is computed once per trie node, and each pre-token's number of pieces is stored.
"""

from __future__ import annotations

import base64
import math
import os
import uuid
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, words, numbers and signs take one leading space; white space before a word stays apart.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED = 1_000_000  # pre-tokens whose counts are kept between texts
CHARS_AT_ONCE = 4_000_000


def read_pieces(path: str | None = None) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a rank file (a base64 piece and its rank per line).

    The file has no probabilities. Ranks follow frequency, so by Zipf's law a piece's probability is taken as
    inversely proportional to its place. ``path`` defaults to the 50k byte-level file in ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class TokenCounts(dict):
    """The number of tokens of each pre-token learnt so far."""

    def __init__(self, pieces: dict[bytes, float]):
        super().__init__()
        # Every ending of a piece, with the piece's score where it is one: reading back from a byte stops at the
        # first string that ends no piece.
        self.endings = {piece[at:]: -math.inf for piece in pieces for at in range(len(piece))} | pieces
        # A byte outside the vocabulary is a token of its own, less likely than any piece.
        self.unknown = min(pieces.values(), default=0.0) - 10

    def learn(self, words: set[str]) -> None:
        """Count new pre-tokens by walking their trie depth first, which is their order when sorted.

        The nodes from the root to the present word are kept; a following word only adds those after the
        prefix that it shares with it.
        """
        endings, unknown = self.endings, self.unknown
        scores, tokens, before = [0.0], [0], b""
        for word, text in sorted((text.encode("utf-8", "surrogatepass"), text) for text in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, count = scores[-1] + unknown, tokens[-1] + 1
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end])
                    if score is None:
                        break
                    if score + scores[start] > best:
                        best, count = score + scores[start], tokens[start] + 1
                scores.append(best)
                tokens.append(count)
            self[text] = tokens[-1]
            before = word

    def count(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each text, given as its pre-tokens."""
        if len(self) >= REMEMBERED:
            self.clear()
        self.learn(set().union(*texts).difference(self))
        return [sum(map(self.__getitem__, words)) for words in texts]


_known: dict[str, TokenCounts] = {}


def _remembered(name: str, pieces: Broadcast) -> TokenCounts:
    """One worker's counts, which outlive its tasks; those of an earlier vocabulary are dropped."""
    if name not in _known:
        _known.clear()
        _known[name] = TokenCounts(pieces.value)
    return _known[name]


def add_token_counts(docs: DataFrame, pieces: dict[bytes, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``n_pretokens`` (long), both 0 for null and empty texts.

    Texts are counted where they lie, without a shuffle. Existing columns of these names are replaced.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(pieces), uuid.uuid4().hex

    @F.pandas_udf("n_tokens long, n_pretokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _remembered(name, shared)
        for batch in batches:
            rows, texts, chars = [], [], 0
            for text in [*batch, None]:
                texts.append(PRE_TOKEN.findall(text or ""))
                chars += len(text or "")
                if chars >= CHARS_AT_ONCE or len(rows) + len(texts) > len(batch):
                    rows += zip(known.count(texts), map(len, texts))
                    texts, chars = [], 0
            yield pd.DataFrame(rows[: len(batch)], columns=["n_tokens", "n_pretokens"])

    found = docs.drop("n_tokens", "n_pretokens").withColumn("_counts", counted(F.col(text)))
    return found.select("*", "_counts.*").drop("_counts")
