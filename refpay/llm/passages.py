"""Cut passages that an earlier document already has, word by word.

Two documents share a passage if they have 13 words in a row in common.

1. Hashes of all runs of 13 words are counted. Those that occur again are
   candidates, and for each the first document that has it is noted.
2. Every document hands over what later documents borrow from it, and lists what it
   borrows itself and from whom.
3. Documents are dealt into shards. Each shard gets the passages that its documents
   borrow, once each, and the text of their sources. Aho-Corasick automata over the
   passages' words first read the sources, which confirms the passages, and then all
   documents of the shard that borrow, which finds every occurrence. So nothing is cut
   because of a hash alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refpay.llm.elias_fano import EliasFano
from refpay.llm.key_sets import as_parts, by_range, dealt_keys, frequent_keys, load, ranges_for, restored, save, sequence, shared_folder
from refpay.llm.text import IS_SPACE, find_words, mix64, release_memory, slices, text_buffer, word_codes
from refpay.session import scratch_store_path

LENGTH = 13

#: Bytes of text for each word, space included.
BYTES_PER_WORD = 6.5

#: Bytes of text in a shard on average; a longer document is a shard's only large one.
IN_SHARD = 4 << 20

#: Bytes of text whose runs of words are looked up together, as each lookup visits all key ranges.
AT_ONCE = 16 << 20

#: Letters in one automaton, which bounds its memory; a shard with more reads its documents again for the next.
IN_AUTOMATON = 1_500_000

#: Words of a passage that an automaton looks for at once; longer ones are cut into such pieces, which overlap.
IN_PIECE = 4_096

#: Letters by which an automaton tells words apart: it looks through a state's successors one by one, so they must be few.
LETTERS = 48

#: Bits of a hash beyond those that tell all bytes of the corpus apart: one candidate in 65,000 is none.
SPARE_BITS = 16

_CODES = word_codes(IS_SPACE, lower=False)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and of each run of 13 words: its first word, its row and its hash."""
    begin, end, hashes, bounds = find_words(data, offsets, _CODES)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    count = max(0, len(hashes) - LENGTH + 1)
    rolled = hashes[:count].copy()
    for k in range(1, LENGTH):
        rolled *= _STEP
        rolled += hashes[k : k + count]
    at = np.flatnonzero(row[:count] == row[LENGTH - 1 :])
    return begin, end, at, row[at], mix64(rolled[at])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``AT_ONCE`` bytes of text; a larger batch stays as it is."""
    some, size = [], 0
    for batch in batches:
        if some and size + batch.column("text").nbytes > AT_ONCE:
            yield pa.concat_batches(some)
            some, size = [], 0
        some.append(batch)
        size += batch.column("text").nbytes
    if some:
        yield pa.concat_batches(some)


def _repeated_runs(texts: pa.Array, again: KeySet, mask: np.uint64) -> list[np.ndarray]:
    """Of each run of 13 words that may occur again: the bytes where it begins and ends, its first word, its row and its hash."""
    none = np.zeros(0, np.int64)
    parts, size, words = [(none, none, none, none, none.view(np.uint64))], 0, 0
    for start, _, data, offsets in slices(texts, 4 << 20):
        begin, end, at, row, keys = _runs(data, offsets)
        held = np.flatnonzero(again.holds(keys & mask))
        at = at[held]
        parts.append((begin[at] + size, end[at + LENGTH - 1] + size, at + words, row[held] + start, keys[held]))
        size, words = size + len(data), words + len(begin)
    return [np.concatenate(part) for part in zip(*parts)]


class _FirstOwners:
    """For each run of words in several documents, the least doc_id of these; one file per key range."""

    def __init__(self, docs: DataFrame):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        mask = ~np.uint64((1 << max(0, 64 - SPARE_BITS - int(size).bit_length())) - 1)
        [again] = frequent_keys(docs, lambda data, offsets: [_runs(data, offsets)[-1] & mask], BYTES_PER_WORD)
        folder, ranges = shared_folder(docs, "owners"), ranges_for(docs, BYTES_PER_WORD)

        def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _together(batches):
                *_, row, keys = _repeated_runs(batch.column("text"), again, mask)
                yield dealt_keys(*_least(keys, batch.column("doc_id").to_numpy()[row], np.zeros(len(keys), bool)), ranges)
            release_memory()

        def build(rows: pd.DataFrame) -> pd.DataFrame:
            part = int(rows["range"].iloc[0])
            keys, owners, several = _least(*restored(rows))
            found = int(several.sum())
            if several.any():
                save(f"{folder}/{part}.arrow", {**as_parts("keys", EliasFano.of(keys[several], 64)), "owners": owners[several]})
            del keys, owners, several
            release_memory()
            return pd.DataFrame({"range": [part], "keys": [found]})

        owners = docs.select("doc_id", "text").mapInArrow(owned, "range int, keys binary, owners binary, several binary")
        built = owners.groupBy("range").applyInPandas(build, "range int, keys long").where("keys > 0").collect()
        self.again, self.mask, self.folder, self.ranges, self.files = again, mask, folder, ranges, frozenset(r["range"] for r in built)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys several documents have, in order of place, and who had them first."""
        shared, owners = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        for part, at in by_range(keys, self.ranges):
            if part in self.files:
                level = load(f"{self.folder}/{part}.arrow")
                found = sequence("keys", level).find(keys[at])
                shared[at], owners[at] = found >= 0, level["owners"][found]
        return np.flatnonzero(shared), owners[shared]


def _least(keys: np.ndarray, owners: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the least owner of each, and whether it has more than one."""
    order = np.argsort(keys)
    keys, owners, several = keys[order], owners[order], several[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if not len(first):
        return keys, owners, several
    least = np.minimum.reduceat(owners, first)
    return keys[first], least, np.logical_or.reduceat(several, first) | (np.maximum.reduceat(owners, first) != least)


def _exchange(docs: DataFrame, owners: _FirstOwners) -> DataFrame:
    """What documents lend and borrow: (source, borrower, shard, passage); for the lender, borrower and shard are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            ids, shards = batch.column("doc_id").to_numpy(), batch.column("shard").to_numpy()
            data, _ = text_buffer(batch.column("text"))
            begin, end, at, row, keys = _repeated_runs(batch.column("text"), owners.again, owners.mask)
            found, source = owners.of(keys)
            mine = source <= ids[row[found]]
            found, source = found[mine], source[mine]
            begin, end, at, row = begin[found], end[found], at[found], row[found]
            # Neighbouring runs of one source make one passage. None leaves its row: the next run there begins 13 words later.
            new = np.append(True, (np.diff(at) != 1) | (np.diff(source) != 0))[: len(at)]
            last = np.append(new[1:], True)[: len(at)]
            source, row = source[new], row[new]
            texts = [data[a:b].tobytes() for a, b in zip(begin[new], end[last])]
            lent = source == ids[row]
            columns = [pa.array(source), pa.array(ids[row], mask=lent), pa.array(shards[row], mask=lent), pa.array(texts, pa.binary())]
            yield pa.record_batch(columns, ["source", "borrower", "shard", "passage"])
        release_memory()

    return docs.mapInArrow(run, "source long, borrower long, shard long, passage binary")


class _Spelling:
    """Words as strings of equal length over few letters; each place has its own letters, so matches begin and end with words."""

    def __init__(self, words: set[bytes]):
        self.size = 1
        while LETTERS**self.size < len(words):
            self.size += 1
        places = [[chr(1 + place * LETTERS + k) for k in range(LETTERS)] for place in range(self.size)]
        self.codes = dict(zip(words, map("".join, itertools.product(*places))))
        self.unknown = "\0" * self.size

    def of(self, words: list[bytes]) -> str:
        get, unknown = self.codes.get, self.unknown
        return "".join([get(w, unknown) for w in words])


def _automata(patterns: set[str]) -> Iterator[ahocorasick.Automaton]:
    """Automata that find these patterns; the value of each is a list of its text and, later, its least source."""
    automaton, letters = ahocorasick.Automaton(), 0
    for pattern in patterns:
        automaton.add_word(pattern, [pattern, None])
        letters += len(pattern)
        if letters > IN_AUTOMATON:
            automaton.make_automaton()
            yield automaton
            automaton, letters = ahocorasick.Automaton(), 0
    if letters:
        automaton.make_automaton()
        yield automaton


def _cut(texts: list[bytes], ids: list[int | None], given: pa.Table) -> pa.StructArray:
    """Cut the passages out of a shard's texts.

    ``given`` has passages of sources, passages to look for, which have no source, and
    the ids of the documents to search, which have no passage.
    """
    borrowers = set(given.column("borrower").to_pylist()) - {None}
    given = given.filter(given.column("passage").is_valid())
    passages = [(source, passage.split()) for source, passage in zip(given.column("source").to_pylist(), given.column("passage").to_pylist())]
    wanted = [words for source, words in passages if source is None]
    spelling = _Spelling({w for words in wanted for w in words})
    size, split = spelling.size, [text.split() for text in texts]
    # A passage keeps the last source that has it, so the smallest comes last.
    sources = sorted(((source, spelling.of(words)) for source, words in passages if source is not None), reverse=True)
    spelt = [(k, own, spelling.of(words)) for k, (own, words) in enumerate(zip(ids, split)) if own in borrowers]
    covered: dict[int, np.ndarray] = {}

    def search(patterns: set[str]) -> list[str]:
        """Mark all that is borrowed, and return the patterns that no source has."""
        missing = []
        for automaton in _automata(patterns):
            for source, text in sources:
                for _, entry in automaton.iter(text):
                    entry[1] = source
            missing += [pattern for pattern, source in automaton.values() if source is None]
            for k, own, text in spelt:
                found = [(end, len(entry[0])) for end, entry in automaton.iter(text) if entry[1] is not None and entry[1] < own]
                if found:
                    ends, lengths = (np.array(found) + [1, 0]).T // size
                    change = covered.setdefault(k, np.zeros(len(split[k]) + 1, np.int64))
                    np.subtract.at(change, ends, 1)
                    np.add.at(change, ends - lengths, 1)
        return missing

    step = IN_PIECE - LENGTH + 1
    missing = search({spelling.of(words[i : i + IN_PIECE]) for words in wanted for i in range(0, len(words) - LENGTH + 1, step)})
    # A source may have all runs of 13 words of a passage, but not in a row.
    search({text[i : i + LENGTH * size] for text in missing for i in range(0, len(text) - LENGTH * size + 1, size)})

    rows = []
    for k, words in enumerate(split):
        kept = words
        if k in covered:
            kept = [words[i] for i in np.flatnonzero(np.cumsum(covered[k])[:-1] == 0)]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
    names = [field.split()[0] for field in ADDED.split(", ")]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))], names)


ADDED = "n_words long, n_removed long, kept string"


def cut_borrowed(docs: DataFrame) -> DataFrame:
    """Take out of every ``text`` the words of passages that a document of smaller doc_id has too.

    Passages are runs of at least 13 words, which may overlap. Words are what stands
    between white space, compared as they are. All passages are judged on the
    whole texts, not on what is left of them, and the first document keeps its own.

    Adds n_words, n_removed and kept, the remaining words with one space between
    them; earlier columns of these names are replaced. Null texts have no words. A
    document without a doc_id neither loses nor claims anything, and documents
    with the same doc_id don't count as each other's source.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // IN_SHARD))
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = scratch_store_path(docs.sparkSession, "passages")
    _exchange(known.withColumn("shard", shard), _FirstOwners(known)).write.parquet(path)
    both = docs.sparkSession.read.parquet(path)
    borrowed = both.where("shard is not null")
    lent = both.where("shard is null").select("source", "passage")
    sources = borrowed.select("source", "shard").distinct().join(lent, "source").select("shard", "source", "passage")
    wanted, borrowers = borrowed.select("shard", "passage").distinct(), borrowed.select("shard", "borrower").distinct()
    passages = sources.unionByName(wanted, allowMissingColumns=True).unionByName(borrowers, allowMissingColumns=True)

    # Packed, the documents' own columns can't clash with the shard's.
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("bytes"))
    packed = packed.withColumn("shard", F.pmod(F.xxhash64(F.coalesce("id", F.length("bytes"))), F.lit(1 + size // IN_SHARD)))

    def cut(mine: pa.Table, given: pa.Table) -> pa.Table:
        release_memory()
        texts = [t or b"" for t in mine.column("bytes").to_pylist()]
        return pa.table([mine.column("row"), _cut(texts, mine.column("id").to_pylist(), given).cast(pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))], ["row", "found"])

    schema = T.StructType([packed.schema["row"], T.StructField("found", T.StructType.fromDDL(ADDED))])
    return packed.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(cut, schema).select("row.*", "found.*")
