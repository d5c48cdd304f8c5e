"""Word-piece token counts without building the pieces.

Greedy longest-match-first segmentation as an automaton: a trie of the vocabulary
whose nodes have failure links. A link leads to the node for what remains of the
matched text once its longest pieces are taken off, and carries the number of those
pieces. Each character moves on through the trie or follows links, so a word takes
time in proportion to its length. A character that no piece covers is spelt in bytes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 200_000
WORD_START = "▁"
SPELT = 1 << 40  # above any number of tokens
COUNTS = "n_words long, n_tokens long, n_unknown long"


class PieceCounter(dict):
    """Maps a word to its number of tokens and whether some of its characters are spelt.

    Words are matched with their word mark in front, so ``pieces`` that start a word have
    it too. A spelt character takes one token for each of its UTF-8 bytes, or a single
    one if the vocabulary has no ``byte_pieces``. Counts of recent words are kept, as
    words repeat.
    """

    def __init__(self, pieces: Iterable[str], *, byte_pieces: bool = True):
        self.byte_pieces = byte_pieces
        cost = dict.fromkeys(filter(None, pieces), 1)
        cost |= {char: self.spelt(char) for char in set("".join(cost)) - set(cost)}
        self.go: list[dict[str, int]] = [{}]
        ends = [0]
        for piece, tokens in cost.items():
            node = 0
            for char in piece:
                if char not in self.go[node]:
                    self.go[node][char] = len(self.go)
                    self.go.append({})
                    ends.append(0)
                node = self.go[node][char]
            ends[node] = tokens
        self.link = [0] * len(self.go)
        self.taken = ends
        level = [0]
        while level:
            below = []
            for node in level:
                for char, child in self.go[node].items():
                    below.append(child)
                    if ends[child]:
                        continue
                    back, taken = self.link[node], self.taken[node]
                    while char not in self.go[back]:  # ends at the root, which knows every character of a piece
                        taken += self.taken[back]
                        back = self.link[back]
                    self.link[child], self.taken[child] = self.go[back][char], taken
            level = below

    def spelt(self, char: str) -> int:
        """Tokens of a character without a piece, marked as such by ``SPELT``."""
        return SPELT + (len(char.encode()) if self.byte_pieces else 1)

    def count(self, word: str) -> tuple[int, bool]:
        go, link, taken = self.go, self.link, self.taken
        node = total = 0
        for char in WORD_START + word:
            while node and char not in go[node]:
                total += taken[node]
                node = link[node]
            if char in go[node]:
                node = go[node][char]
            else:
                total += self.spelt(char)
        while node:
            total += taken[node]
            node = link[node]
        return total % SPELT, total >= SPELT

    def __missing__(self, word: str) -> tuple[int, bool]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.count(word)
        return found


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """Counter for the pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return PieceCounter((model.id_to_piece(i) for i in ids if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))),
        byte_pieces=any(map(model.is_byte, ids)))


def token_counts(text: Column, model_file: str) -> Column:
    """Struct of n_words, n_tokens and n_unknown for each text.

    Words are what white space divides. Characters that no piece covers are counted by
    their bytes, and a word that has any is unknown. Null and empty texts have none of
    either.
    """

    @F.pandas_udf(COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces = piece_counter(model_file)
        rows = []
        for text in texts:
            found = [pieces[word] for word in text.split()] if text else []
            rows.append((len(found), sum(tokens for tokens, _ in found), sum(unknown for _, unknown in found)))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])

    return count(text)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Word and token counts of every document: doc_id, n_words, n_tokens, n_unknown."""
    return docs.select("doc_id", token_counts(F.col("text").cast("string"), model_file).alias("n")).select("doc_id", "n.*")
