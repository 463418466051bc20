"""Token ids of texts under a public byte-level BPE vocabulary, word by word.

The vocabulary's split pattern never joins a word with what comes before a
single space. So each distinct word is encoded once, and a text's ids are those
of its words in order. Texts with a space next to other white space are encoded
whole.

The vocabulary's JSON file may add tokens such as an end-of-text mark, which
count wherever a text has them. Texts with one are encoded by that file.
"""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from climawatch.llm import text_hashing

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
#: Texts that are encoded whole: empty ones, those with a space next to another blank, and those with one at an end.
NOT_BY_WORD = rf"{_BLANK} | {_BLANK}|\A{_BLANK}| \z|\A\z"
#: Ids are stored as unsigned 16-bit numbers; larger vocabularies are refused.
STORED = np.dtype("<u2")
#: Bytes of text whose words are encoded together.
STEP_BYTES = 8 << 20


def vocabulary_path() -> str:
    """The rank file of the default vocabulary, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordEncoder:
    """Encodes by a rank file, and by the JSON file of the same name beside it where a text has one of its added tokens."""

    def __init__(self, path: str):
        self.json_path = f"{os.path.splitext(path)[0]}.json"
        with open(self.json_path, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added_tokens = list(added)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        if max([*ranks.values(), *added.values()]) > np.iinfo(STORED).max:
            raise ValueError(f"{path} has ids over {np.iinfo(STORED).max}")
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.begins_word = np.zeros(max(ranks.values()) + 1, bool)
        self.begins_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    @cached_property
    def tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(self.json_path)

    def whole(self, text: str) -> bytes:
        if any(token in text for token in self.added_tokens):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, STORED).tobytes()
        return np.array(self.encoding.encode_ordinary(text), STORED).tobytes()

    def _by_word(self, texts: pa.Array) -> list[bytes] | None:
        """The ids of texts without adjacent blanks; None if their words can't be told apart."""
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary), " ")
        ids = self.encoding.encode_to_numpy(f" {joined[0].as_py()}", disallowed_special=()).astype(STORED)
        starts = np.flatnonzero(self.begins_word[ids])  # a token begins with a space where a word does
        if len(starts) != len(coded.dictionary):
            return None
        sizes = np.diff(np.append(starts, len(ids)))
        words, bounds = coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        heads = [self.whole(w) for w in coded.dictionary.take(pa.array(words[bounds[:-1]])).to_pylist()]
        lengths = sizes[words]
        lengths[bounds[:-1]] = 0  # a text's first word has no space in front
        ends = np.cumsum(lengths)
        places = np.repeat(starts[words] - (ends - lengths), lengths) + np.arange(ends[-1])
        stored = ids[places].tobytes()
        cuts = (np.concatenate([[0], ends])[bounds] * STORED.itemsize).tolist()
        return [head + stored[a:b] for head, a, b in zip(heads, cuts[:-1], cuts[1:], strict=True)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as STORED numbers; none for a null or empty one."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        _, offsets = text_hashing.utf8(texts)
        found: list[bytes] = []
        for first, last in text_hashing.steps(offsets, STEP_BYTES):
            part = texts.slice(first, last - first)
            whole = pc.match_substring_regex(part, NOT_BY_WORD)
            for token in self.added_tokens:
                whole = pc.or_(whole, pc.match_substring(part, token))
            plain = part.filter(pc.invert(whole))
            encoded = iter((self._by_word(plain) if len(plain) else None) or [self.whole(t) for t in plain.to_pylist()])
            found.extend(self.whole(part[i].as_py()) if own else next(encoded) for i, own in enumerate(whole.to_pylist()))
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python process."""
    return WordEncoder(path)
