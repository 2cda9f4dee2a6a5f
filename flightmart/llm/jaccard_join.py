"""Similarity join of documents by the Jaccard similarity of their word n-grams, with token-combination prefixes.

Two sets that are similar enough must share a token among the first few of each
in any common order ("prefix"). Tokens found all over the corpus make useless
index keys, though. So tokens are ordered rare ones first and the frequent ones
are split into classes; a rare token is an index key by itself, a frequent one
only together with another of its class. As a class's first token then proves
nothing, prefixes are extended until the keys cannot all be missed.

Documents with equal sets count once. The documents of a key are not paired as
rows: they meet in the group of one of them, the key's centre. Short
bit patterns of their tokens, which bound how much two sets differ, first drop
the documents that cannot have a partner there. The others are compared with
one centre each, which joins up most groups; only what is still apart then, and
could be similar, is compared all with all, block by block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components
from flightmart.llm.shared import WORD_PATTERN, Workspace, lower_ascii, members_only
from flightmart.sources.feeds import read_table

CELLS, CLASSES, FREQUENT = 1 << 18, 16, 4
BLOCK_ROWS, MATRIX_ROWS, BLOCK_TOKENS, TASK_ROWS, SLICE_TOKENS = 2_000, 1_000, 1_000_000, 20_000, 500_000
SIZE_STEPS = 4  # a size bucket is that many times as wide as the sizes of two similar sets can be apart
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """(doc_id, tokens): hashes of each document's distinct runs of ``words`` words, or of all its words if fewer."""
    split = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0)
    hashed = texts.select("doc_id", F.transform(split, lambda w: F.xxhash64(w)).alias("w"))
    n = F.size("w")
    runs = F.transform(F.sequence(F.lit(0), n - words), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(words)]))
    return hashed.select("doc_id", F.when(n == 0, F.array().cast("array<bigint>")).when(n < words, F.array(F.xxhash64("w")))
                         .otherwise(F.array_distinct(runs)).alias("tokens"))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that sums of them tell sets apart."""
    values = values.astype(np.uint64) * _SPREAD
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An array column as one flat array and the length of each row."""
    return np.asarray(column.flatten()).view(np.uint64), np.asarray(column.value_lengths()).astype(np.int64)


def _set_sums(tokens: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    sums = np.zeros(n, dtype=np.uint64)
    np.add.at(sums, owner, mix(tokens))
    return sums


def in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of sets (second column) with about 500,000 tokens, so that memory doesn't depend on Arrow's batch size."""
    total = np.cumsum(np.asarray(batch.column(1).value_lengths()).astype(np.int64)) // SLICE_TOKENS
    cuts = [0, *(np.flatnonzero(np.diff(total)) + 1).tolist(), len(total)]
    return (batch.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:]) if end > begin)


def bit_patterns(tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its tokens falls on each of at least as many bits as it has tokens.

    Patterns of two sets differ in at most as many bits as the sets do in tokens.
    """
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = (ends - bits)[owner] + (mix(tokens) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(ends[-1]) if len(ends) else 0) & 1).astype(np.uint8)).tobytes()
    return [packed[(end - n) // 8:end // 8] for end, n in zip(ends.tolist(), bits.tolist())]


def possible_partners(patterns: list[bytes], sizes: np.ndarray, groups: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """For each set, which sets of other groups could be similar enough, judging by their sizes and bit patterns."""
    lengths = np.array([len(p) for p in patterns])
    folded = {length: np.zeros((len(patterns), length // 8), dtype=np.uint64) for length in np.unique(lengths).tolist()}
    for length, table in folded.items():
        for i in np.flatnonzero(lengths >= length):
            table[i] = np.bitwise_xor.reduce(np.frombuffer(patterns[i], dtype=np.uint64).reshape(-1, length // 8), axis=0)
    for i in range(len(patterns)):
        most = (sizes + sizes[i]) * (100 - percent)
        possible = (np.abs(sizes - sizes[i]) * (100 + percent) <= most) & (groups != groups[i])
        # two patterns are compared at the length of the shorter one; folded further, large sets would all look alike
        shorter = np.minimum(lengths, lengths[i])
        for length, table in folded.items():
            at = np.flatnonzero(possible & (shorter == length))
            if len(at):
                possible[at] = np.bitwise_count(table[at] ^ table[i]).sum(axis=1, dtype=np.int64) * (100 + percent) <= most[at]
        yield possible


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (size, hash and bit pattern of its set), and at the end one for each cell of token counts."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_hash", pa.int64()), ("set_check", pa.int64()), ("bits", pa.binary()), ("cell", pa.int64())])
    seen = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for part in in_slices(batch):
            tokens, sizes = _flat(part.column(1))
            seen += np.bincount((tokens % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = [_set_sums(t, owner, len(sizes)).view(np.int64) for t in (tokens, ~tokens)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *map(pa.array, sums), pa.array(
                bit_patterns(tokens, sizes), pa.binary()), pa.nulls(len(sizes), pa.int64())], schema=schema)
    cells = np.flatnonzero(seen)
    nothing = pa.nulls(len(cells), pa.int64())
    yield pa.RecordBatch.from_arrays([nothing, pa.array(seen[cells]), nothing, nothing, pa.nulls(len(cells), pa.binary()), pa.array(cells)],
                                     schema=schema)


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The fewest tokens a set must share with any set that is similar enough."""
    return -(-percent * sizes // 100)


def size_buckets(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each set's size, and that of the largest set similar to it: the same or the next."""
    if percent == 100:
        return sizes, sizes
    steps = np.log(np.maximum(sizes, 1)) / np.log(100 / percent) + 1e-9
    return (steps // SIZE_STEPS).astype(np.int64), ((steps + 1 + 1e-6) // SIZE_STEPS).astype(np.int64)


def classes_of(buckets: np.ndarray, percent: int) -> np.ndarray:
    """Classes of frequent tokens for sets of a size bucket: at least 16, and in proportion to the size.

    A class then holds a few tokens of a set, however large, and so gives a few pairs.
    """
    smallest = buckets if percent == 100 else (100 / percent) ** (buckets * SIZE_STEPS)
    return np.maximum(CLASSES, smallest // 32).astype(np.int64)


def index_keys(tokens: np.ndarray, sizes: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of many sets: (set number, key). Similar sets share at least one.

    Only sets of one size bucket share keys, so a set near the upper end of its
    bucket has keys for the next one, too.
    """
    own, upper = size_buckets(sizes, percent)
    owner, key = prefix_keys(tokens, sizes, classes_of(own, percent), frequent, percent)
    both = np.flatnonzero(upper != own)
    again, more = prefix_keys(tokens[np.repeat(upper != own, sizes)], sizes[both], classes_of(upper[both], percent), frequent, percent)
    return np.concatenate([owner, both[again]]), np.concatenate([
        mix(key + own[owner].astype(np.uint64)), mix(more + upper[both][again].astype(np.uint64))])


def prefix_keys(tokens: np.ndarray, sizes: np.ndarray, classes: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sets that deal their frequent tokens into the given numbers of classes.

    ``frequent`` says for each cell how far it lies above the limit for frequent
    tokens. The rarest tokens come first, so that a phrase known from elsewhere is
    seldom a key, also where it stays below the limit.
    A prefix ends when its keys outnumber the tokens a similar set may lack: a
    rare token counts one, a frequent one counts if its class came up before.
    Sets too small for that use single tokens throughout; sizes near the limit
    use both ways, because their partners may be on either side of it.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    excess = frequent[(tokens % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((tokens, excess, owner))
    tokens, often = tokens[order], excess[order] > 0
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    lacking = (sizes - needed(sizes, percent))[owner]
    least = -(-(CLASSES + 1) * 100 // percent)
    small, large = (sizes <= least * 100 // percent)[owner], (sizes >= least)[owner]

    plain = small & (np.arange(len(tokens)) - begins <= lacking)
    found = [(owner[plain], mix(tokens[plain]))]

    offsets = np.cumsum(classes + 1) - classes - 1
    group = offsets[owner] + np.where(often, 1 + (mix(tokens) >> np.uint64(32)).astype(np.int64) % classes[owner], 0)
    counts = np.ones(len(tokens), dtype=np.int64)
    places = np.flatnonzero(often)
    counts[places[np.unique(group[places], return_index=True)[1]]] = 0
    total = np.cumsum(counts) - counts
    prefix = large & (total - total[begins] <= lacking) if len(tokens) else large
    single = prefix & ~often
    found.append((owner[single], mix(~tokens[single])))
    paired = np.flatnonzero(prefix & often)
    paired = paired[np.argsort(group[paired], kind="stable")]
    apart = 1
    while apart < len(paired):
        first, second = paired[:-apart], paired[apart:]
        same = group[first] == group[second]
        if not same.any():
            break
        found.append((owner[first[same]], mix(mix(tokens[first[same]]) + tokens[second[same]])))
        apart += 1
    owner, key = (np.concatenate(part) for part in zip(*found))
    return owner, key


def like_centre(sets: list[np.ndarray], centre: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar enough to the centre."""
    sizes = np.array([len(s) for s in sets])
    hits = np.isin(np.concatenate(sets), centre)
    common = np.bincount(np.repeat(np.arange(len(sets)), sizes), weights=hits, minlength=len(sets)).astype(np.int64)
    return 100 * common >= percent * (sizes + len(centre) - common)


def similar_pairs(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up different groups of sets; one is enough for any two groups, also by way of others."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    kept = uses[column] > 1
    column, owner = np.unique(column[kept], return_inverse=True)[1], owner[kept]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, 4096):
        at = (column >= begin) & (column < begin + 4096)
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[at], column[at] - begin] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    root, links = {g: g for g in groups.tolist()}, []

    def find(g: int) -> int:
        while root[g] != g:
            root[g] = g = root[root[g]]
        return g

    for a, b in np.argwhere((100 * common.astype(np.int64) >= percent * union.astype(np.int64)) & (groups[:, None] < groups[None, :])):
        x, y = find(int(groups[a])), find(int(groups[b]))
        if x != y:
            root[x] = y
            links.append((int(a), int(b)))
    return links


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word runs have a Jaccard similarity of ``percent`` / 100 or more.

    Returns id, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id that can be reached over links. Words are separated by ASCII
    white space and compare with A-Z in lower case. No link between different
    texts is lost and no number of partners is capped.

    Null, empty and blank texts have no words and are linked with nothing.
    Rows that repeat an id are returned as often; the id's texts are linked like
    copies if they are equal. Rows with a null id are linked with nothing and have
    a null ``component_id``. An empty table gives an empty result.
    """
    work, results = Workspace(docs.sparkSession, "jaccard"), Workspace(docs.sparkSession, "jaccard-results")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = shingle_sets(texts, words)
    summary = work.save(sets.mapInArrow(summarise, "doc_id long, n long, set_hash long, set_check long, bits binary, cell long"), "summary")
    cells = summary.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n"))
    counted = cells.toArrow()  # a row for each cell, whatever the corpus
    counts = np.zeros(CELLS)
    counts[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    # frequent is a cell that holds several times its share: at most a quarter of them
    frequent = (counts - max(50, FREQUENT * counts.mean())).astype(np.float32)
    same = ["n", "set_hash", "set_check"]
    known = results.save(summary.where("cell is null").select("doc_id", *same), "known")
    classes = results.save(known.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(map(in_slices, batches)):
            tokens, sizes = _flat(part.column(1))
            sums = _set_sums(tokens, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
            alone = np.zeros(len(sizes), dtype=bool)
            alone[np.unique(sums, return_index=True)[1]] = True  # of equal sets in a slice, one speaks for all
            owner, key = index_keys(tokens[np.repeat(alone, sizes)], np.where(alone, sizes, 0), frequent, percent)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(sums[owner].view(np.int64))], names=["key", "set_hash"])

    # by far the most rows of all steps, so they name a document by nothing but the hash of its set
    found = sets.where("doc_id is not null").mapInArrow(keys, "key long, set_hash long")
    by_key = Window.partitionBy("key").orderBy("set_hash")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = found.select("set_hash", F.lag("set_hash").over(by_key).alias("previous"), F.first("set_hash").over(whole).alias("low"),
                          F.last("set_hash").over(whole).alias("high"))
    # documents that share a key meet in the group of the one with the smallest hash
    met = work.save(shared.where("low <> high and not (previous <=> set_hash)").select("low", "set_hash").distinct(), "met")
    work.release()
    groups = work.save(met.join(classes.select("set_hash", F.col("first_id").alias("id")), "set_hash").join(
        classes.select(F.col("set_hash").alias("low"), F.col("first_id").alias("centre")), "low").select("centre", "id").distinct(), "groups")
    tasks = max(1, -(-groups.count() // TASK_ROWS))
    patterns = summary.where("cell is null and n > 0").select(F.col("doc_id").alias("id"), "n", "bits").dropDuplicates(["id"])

    def in_blocks(rows: DataFrame, most_rows: int, most_weight: int, payload: DataFrame) -> GroupedData:
        """Deal groups out to tasks; one over a limit as pairs of blocks, so that any two of its rows meet somewhere.

        The payload joins last: it is large, and so moves to its task only once.
        """
        blocks = rows.groupBy("centre").agg(F.ceil(F.greatest(
            F.count("id") / most_rows, F.sum("weight") / most_weight)).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
            F.least(own, b).alias("i"), F.greatest(own, b).alias("j")))
        dealt = rows.join(blocks, "centre").select(*rows.columns, F.explode(pairs).alias("pair"))
        return dealt.join(payload, "id").groupBy(F.pmod(F.xxhash64("centre"), F.lit(tasks)).alias("task"), "pair")

    def by_centre(table: pa.Table) -> Iterator[pa.Table]:
        table = table.sort_by([("centre", "ascending"), ("id", "ascending")])
        centres = table.column("centre").to_numpy()
        cuts = [0, *(np.flatnonzero(centres[1:] != centres[:-1]) + 1).tolist(), len(centres)]
        return (table.slice(begin, end - begin) for begin, end in zip(cuts, cuts[1:]))

    def prune(table: pa.Table) -> pa.Table:
        kept = []
        for group in by_centre(table):
            ids, centre = group.column("id").to_numpy(), group.column("centre")[0].as_py()
            hopeful, direct = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
            for i, possible in enumerate(possible_partners(group.column("bits").to_pylist(), group.column("n").to_numpy(),
                                                           group.column("part").to_numpy(), percent)):
                hopeful[i] = possible.any()
                if ids[i] == centre:
                    direct = possible
            kept.append(group.select(["centre", "id", "part"]).append_column("direct", pa.array(direct)).filter(pa.array(hopeful)))
        return pa.concat_tables(kept)

    def hopeful_rows(rows: DataFrame, name: str) -> DataFrame:
        """The rows that could be similar to one of another part of their group, and whether the centre could be that one (``direct``)."""
        pruned = in_blocks(rows.withColumn("weight", F.lit(1)), BLOCK_ROWS, BLOCK_ROWS, patterns).applyInArrow(
            prune, "centre long, id long, part long, direct boolean")
        return work.save(pruned.groupBy("centre", "id", "part").agg(F.max("direct").alias("direct")), name)

    def compare_with_centre(table: pa.Table) -> pa.Table:
        links = []
        for group in by_centre(table):
            ids, centre = group.column("id").to_numpy(), group.column("centre")[0].as_py()
            sets = [np.asarray(t.values) for t in group.column("tokens")]
            links += [(centre, i) for i in ids[like_centre(sets, sets[int(np.flatnonzero(ids == centre)[0])], percent)] if i != centre]
        return as_links(links)

    def compare_all(table: pa.Table) -> pa.Table:
        links = []
        for group in by_centre(table):
            ids = group.column("id").to_numpy()
            sets = [np.asarray(t.values) for t in group.column("tokens")]
            links += [(ids[i], ids[j]) for i, j in similar_pairs(sets, group.column("part").to_numpy(), percent)]
        return as_links(links)

    def as_links(links: list[tuple[int, int]]) -> pa.Table:
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def token_sets(members: DataFrame) -> DataFrame:
        """(id, tokens) of all members and a few others, which the next join drops."""
        likely = texts.where(members_only(members, "id")(F.col("doc_id")))
        return shingle_sets(likely, words).withColumnRenamed("doc_id", "id").dropDuplicates(["id"])

    hopeful = hopeful_rows(groups.withColumn("part", F.col("id")), "hopeful")
    # first each document with one centre; the centre's set goes to every block of its documents
    stars = work.save(hopeful.where("direct").groupBy("id").agg(F.min("centre").alias("centre")), "stars")
    blocks = stars.groupBy("centre").agg(F.ceil(F.count("id") / MATRIX_ROWS).cast("int").alias("blocks"))
    rays = stars.join(blocks, "centre").select("centre", "id", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    hubs = blocks.select("centre", F.col("centre").alias("id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    near = rays.unionByName(hubs)
    links = work.save(near.join(token_sets(near), "id").groupBy(F.pmod(F.xxhash64("centre"), F.lit(tasks)).alias("task"), "block").applyInArrow(
        compare_with_centre, "a long, b long"), "links")
    work.release()

    # then what is still apart: only groups that hold documents of several components
    joined = connected_components(work, links).select(F.col("node").alias("id"), "component")
    parted = hopeful.select("centre", "id").join(joined, "id", "left").select("centre", "id", F.coalesce("component", "id").alias("part"))
    several = parted.groupBy("centre").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("centre")
    apart = hopeful_rows(parted.join(several, "centre"), "apart").drop("direct")
    sized = apart.join(patterns.select("id", F.col("n").alias("weight")), "id")
    more = in_blocks(sized, MATRIX_ROWS, BLOCK_TOKENS, token_sets(apart)).applyInArrow(compare_all, "a long, b long")
    final = results.save(connected_components(work, links.unionByName(more)), "components")
    work.discard()

    labelled = classes.join(final, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return known.join(labelled, same, "left").select(
        F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-copies: documents that share nine tenths of their three-word runs."""
    return join_similar(read_table(spark, tables, "documents"), words=3, percent=90)
