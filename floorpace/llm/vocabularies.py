"""Public tokenizer vocabularies, applied to the different words of many texts at once."""

from __future__ import annotations

import base64
import os

import numpy as np
import sentencepiece
import tiktoken

from floorpace.llm.words import Words

#: How the byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary:
    """A vocabulary file: a SentencePiece ``.model`` or a ``.tiktoken`` file of ranks.

    ``broken`` tells for each token whether it is a byte or another piece of a
    character: what a vocabulary falls back to where it knows no better.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self.broken = np.array([pieces.is_byte(i) or pieces.is_unknown(i) for i in range(pieces.get_piece_size())])
            self.encode = lambda words: pieces.encode(words, num_threads=1)
        else:
            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.broken = np.zeros(max(ranks.values()) + 1, dtype=bool)
            for token, rank in ranks.items():
                self.broken[rank] = "�" in token.decode(errors="replace")
            self.encode = lambda words: [encoding.encode_ordinary(" " + w) for w in words]

    def measure(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text, the broken ones among them, and the entropy of its tokens in bits.

        Words are encoded one by one, each different one once.
        """
        encoded = self.encode(words.distinct.to_pylist())
        sizes = np.array([len(tokens) for tokens in encoded], dtype=np.int64)
        tokens = np.fromiter((t for word in encoded for t in word), dtype=np.int64, count=sizes.sum())
        first = np.cumsum(sizes) - sizes
        repeats = sizes[words.word]
        row = np.repeat(words.row, repeats)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        token = tokens[np.repeat(first[words.word], repeats) + inside]
        total = words.per_row(row)
        pair, n = np.unique(row * len(self.broken) + token, return_counts=True)
        # With n of N tokens equal: the sum of -n/N log(n/N) is log N - (sum of n log n) / N.
        weighted = np.bincount(pair // len(self.broken), weights=n * np.log2(n), minlength=words.rows)
        entropy = np.where(total > 0, np.log2(np.maximum(total, 1)) - weighted / np.maximum(total, 1), 0.0)
        return total, words.per_row(row[self.broken[token]]), entropy


def load(folder: str, names: tuple[str, ...]) -> list[Vocabulary]:
    return [Vocabulary(os.path.join(folder, name)) for name in names]
