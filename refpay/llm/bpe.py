"""BPE encoding by guess and check.

A word is first cut greedily into the longest tokens of the vocabulary. The cut
equals the exact result of merging if, and only if, each token is what merging
makes of its own letters and no two neighbours would have been merged across
their border. Both are looked up for all pairs of a batch at once. Only words
that fail are merged step by step.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words whose ids a task remembers.
REMEMBERED = 500_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE tokenizer whose last symbol of a word carries a suffix, from a tokenizer file's text.

    Reads the JSON format of the ``tokenizers`` library. Supports the settings
    that such vocabularies use: NFC, lower case, one splitting pattern, a byte
    alphabet, an end-of-word suffix, and special tokens taken from the text as
    they stand. Other settings are refused.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        if (model["type"], kinds, split["type"], letters["type"], spec["decoder"]) != ("BPE", ["NFC", "Replace", "Lowercase"], "Split", "ByteLevel", None):
            raise ValueError("only lower-casing word BPE files without a decoder are supported")
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = np.full(max([*self.vocab.values(), *self.special.values()]) + 1, "", object)
        for name, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = name
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(_byte_letters())})

        # merged[(a, b)] = (rank, result); the first merge that makes a token is the last step of merging its letters.
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        count = len(self.names)
        self.made = np.full(count, np.iinfo(np.int64).max // 2)  # rank of the merge that makes a token; letters: -1
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        pairs, ranks = [], []
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, z = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merged[x, y] = rank, z
            pairs.append(x * count + y)
            ranks.append(rank)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.array(pairs)[order], np.array(ranks)[order]
        for letter in _byte_letters():
            for name in (letter, letter + self.suffix):
                self.made[self.vocab[name]] = -1
        # Tokens that merging their own letters gives back; only these may be guessed.
        self.sound: dict[str, int] = {}
        for name, i in self.vocab.items():
            body, ends = name.removesuffix(self.suffix), name.endswith(self.suffix)
            steps = self._merge(self._symbols(body, ends))
            if steps[0] == [i]:
                self.sound[name] = i
                if len(body) > 1:
                    self.made[i], self.left[i], self.right[i] = steps[1]
        self.longest: dict[str, int] = {}  # by a token's first letters
        for name in self.sound:
            body = name.removesuffix(self.suffix)
            self.longest[body[:3]] = max(len(body), self.longest.get(body[:3], 0))

    def _symbols(self, body: str, ends: bool) -> list[int]:
        names = [*body[:-1], body[-1] + self.suffix if ends else body[-1]]
        return [self.vocab[name] for name in names]

    def _merge(self, ids: list[int]) -> tuple[list[int], tuple[int, int, int]]:
        """Merge the pair of least rank, the leftmost of equals, until none is left; also the last merge: rank, left, right."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        waiting = [(self.merged[p][0], at, *p) for at, p in enumerate(zip(ids, ids[1:])) if p in self.merged]
        heapq.heapify(waiting)
        last = (-1, -1, -1)
        while waiting:
            rank, at, a, b = heapq.heappop(waiting)
            then = after[at]
            if then < 0 or ids[at] != a or ids[then] != b:
                continue
            last = rank, a, b
            ids[at], ids[then] = self.merged[a, b][1], -1
            after[at] = after[then]
            if after[then] >= 0:
                before[after[then]] = at
            for start, end in ((before[at], at), (at, after[at])):
                if start >= 0 and end >= 0 and (pair := (ids[start], ids[end])) in self.merged:
                    heapq.heappush(waiting, (self.merged[pair][0], start, *pair))
        return [i for i in ids if i >= 0], last

    def _guess(self, word: str) -> list[int]:
        ids, start = [], 0
        while start < len(word):
            for end in range(min(len(word), start + self.longest.get(word[start : start + 3], 2)), start, -1):
                found = self.sound.get(word[start:end] + self.suffix if end == len(word) else word[start:end])
                if found is not None:
                    ids.append(found)
                    start = end
                    break
        return ids

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a[i] and b[i] stay apart when the letters of both are merged together.

        While both grow, the border lies between a piece at a's right end and
        one at b's left end. A merge across it happens if its rank comes before
        the merges that swallow these pieces; at equal rank the leftmost goes
        first, so a's own merge wins and b's loses. The pieces are visited from
        the tokens back to the letters, undoing the later merge each time.
        """
        count, never = len(self.names), np.iinfo(np.int64).max
        apart = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_ends, b_ends = np.full(len(a), never), np.full(len(a), never)
        while len(at):
            pair = a * count + b
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[found] == pair, self.ranks[found], never)
            crossed = (rank < a_ends) & (rank <= b_ends) & (rank != never)
            apart[at[crossed]] = False
            go_on = ~crossed & ((self.made[a] >= 0) | (self.made[b] >= 0))
            at, a, b, a_ends, b_ends = (x[go_on] for x in (at, a, b, a_ends, b_ends))
            undo_a = self.made[a] >= self.made[b]
            a_ends, b_ends = np.where(undo_a, self.made[a], a_ends), np.where(undo_a, b_ends, self.made[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, a run of text without white space in lower case."""
        spelled = [w.translate(self.letters) if w.isascii() else w.encode().decode("latin-1").translate(self.letters) for w in words]
        guesses = [self._guess(w) for w in spelled]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(guesses)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * len(self.names) + flat[inside + 1], return_inverse=True)
        good = self.compatible(*np.divmod(pairs, len(self.names)))
        for w in np.unique(owner[inside[~good[back]]]):
            guesses[w] = self._merge(self._symbols(spelled[w], True))[0]
        return guesses

    def _words(self, chunk: str) -> list[str]:
        if not chunk.isascii():
            # Letter by letter, so a final sigma is lower-cased like any other.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self.pattern.findall(chunk.lower())

    def _chunks(self, text: str) -> list[str]:
        """The text cut at spaces, line ends and special tokens, which are chunks of their own; no word crosses a cut."""
        parts = self.specials.split(text) if self.specials and any(name in text for name in self.special) else [text]
        return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else part.replace("\n", " ").split(" "))]

    def encode_batch(self, texts: Iterable[str | None], known: dict[str, bytes]) -> Iterator[np.ndarray]:
        """Ids of each text; null counts as empty. ``known`` carries chunks' ids, 32 bits each, from batch to batch."""
        cut = [self._chunks(t or "") for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        if not known:
            known.update({name: np.uint32(i).tobytes() for name, i in self.special.items()})
        new = {chunk: self._words(chunk) for chunks in cut for chunk in set(chunks) if chunk not in known}
        words = list({w for ws in new.values() for w in ws})
        ids = {w: np.array(i, np.uint32).tobytes() for w, i in zip(words, self.encode_words(words))}
        known.update((chunk, b"".join([ids[w] for w in ws])) for chunk, ws in new.items())
        for chunks in cut:
            yield np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' names with a space between them, as the library decodes without a decoder."""
        return " ".join(self.names[ids])


@functools.lru_cache(maxsize=1)
def _loaded(definition: str) -> tuple[WordBpe, dict[str, bytes]]:
    """The tokenizer and the chunks known so far, kept from task to task of a worker."""
    return WordBpe(definition), {}


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode each document's whole ``text`` and decode it again.

    Returns doc_id, ids (array<int>) and decoded (string). ``definition`` is the
    text of a tokenizer file, a few MB at most, sent to the executors with the
    task. Null and empty texts have no ids.
    """
    return _encoded(docs, definition, "doc_id long, ids array<int>, decoded string", [pa.int64(), pa.list_(pa.int32()), pa.string()], lambda ids, decoded: (ids.astype(np.int32), decoded))


def encode_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Like ``encode``, with n_tokens and the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""

    def digests(ids: np.ndarray, decoded: str) -> tuple:
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _encoded(docs, definition, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", [pa.int64(), pa.int64(), pa.string(), pa.string()], digests)


def _encoded(docs: DataFrame, definition: str, schema: str, kinds: list[pa.DataType], columns) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = _loaded(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                rows = [columns(ids, bpe.decode(ids)) for ids in bpe.encode_batch(some.column("text").to_pylist(), known)]
                yield pa.record_batch([some.column("doc_id").cast(pa.int64()), *(pa.array(v, k) for v, k in zip(zip(*rows), kinds[1:]))], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
