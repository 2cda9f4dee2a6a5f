"""Line dedup: drop lines that many documents share, but for one copy, with levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import ASCII_SPACE, Workspace, lower_ascii, mark_members, wide_hash
from flightmart.sources.feeds import read_table

KEY = ["h1", "h2"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Line hashes already seen, kept as sorted runs in levels.

    Each batch of lines is merge-anti-joined with the runs; the hashes that are
    new form a run of their own on level 0. When a level holds ``fanout`` runs
    they are merged into one run of the next level, so n batches leave about
    ``fanout * log(n)`` runs and every hash is rewritten once per level.
    """

    def __init__(self, work: Workspace, fanout: int = 4):
        self.work, self.fanout, self.levels = work, fanout, [[]]

    def runs(self) -> DataFrame | None:
        """All runs as one table of (h1, h2, keeper); no hash occurs twice."""
        found = None
        for run in (run for level in self.levels for run in level):
            found = run if found is None else found.unionByName(run)
        return found

    def _write(self, run: DataFrame, level: int) -> None:
        # range-partitioned and sorted files: a later merge reads each run in key order
        self.levels[level].append(self.work.save(run.orderBy(*KEY), f"run-{level}"))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (h1, h2, doc_id); a new hash is kept for the batch's largest doc_id."""
        seen = self.runs()
        fresh = lines.groupBy(*KEY).agg(F.max("doc_id").alias("keeper"))
        self._write(fresh if seen is None else fresh.join(seen, KEY, "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.levels[level][0]
            for run in self.levels[level][1:]:
                merged = merged.unionByName(run)
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(merged, level + 1)
            self.levels[level] = []
            level += 1


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                min_docs: int = 5, batches: int = 4, fanout: int = 3, carry: list[str] | None = None) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents everywhere but in the largest id that holds them.

    Lines compare by key: ASCII white space stripped at both ends, A-Z in lower
    case. Keys under ``min_chars`` characters always stay. Returns id,
    ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines joined by
    newlines, and the columns named in ``carry``. The documents are taken in ``batches``, largest ids first, so the
    first copy seen is the one to keep.

    A null text is one empty line. All copies of a line within the kept document
    stay. Rows repeating an id count as one document, of which every row is
    returned. Rows with a null id keep all their lines. An empty table gives an
    empty result.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         F.struct(F.lit(0), *(carry or [])).alias("carried"))
    line = lower_ascii(F.btrim("line", F.lit(ASCII_SPACE)))
    lines = work.save(
        source.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "pos", line.alias("key")).where(F.char_length("key") >= min_chars)
        .select("doc_id", "pos", *wide_hash(F.col("key"))), "lines")
    # Most lines occur once: those that occur too seldom go first, then documents are counted for the others.
    # Each list is written first, so that the joins read two plain shuffles and a line in very many documents can be split up.
    often = work.save(lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select(*KEY), "often")
    candidates = work.save(lines.join(often, KEY, "left_semi"), "candidates")
    shared = work.save((candidates.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")).groupBy(*KEY).agg(F.count("one").alias("n_docs"))
              .where(F.col("n_docs") >= min_docs).select(*KEY)), "shared")
    repeated = work.save(candidates.join(shared, KEY, "left_semi"), "repeated")

    runs = LineRuns(work, fanout)
    cuts = repeated.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        batch = repeated
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch)

    dropped = Workspace(docs.sparkSession, "line-dedup-results").save(
        repeated.join(runs.runs(), KEY).where(F.col("doc_id") != F.col("keeper")).groupBy("doc_id").agg(F.collect_set("pos").alias("drop")), "dropped")
    work.discard()
    # only documents that may lose lines take part in the join; the other texts stay where they are
    marked = mark_members(source, dropped, "doc_id", "doubtful")
    everything = marked.where(~F.col("doubtful")).withColumn("drop", F.lit(None).cast("array<int>")).unionByName(
        marked.where("doubtful").join(dropped, "doc_id", "left")).withColumn("lines", lines_of(F.col("text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    return everything.select(
        F.col("doc_id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
        F.when(F.col("drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("kept"),
        *[F.col("carried")[c].alias(c) for c in carry or []])


def document_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Free the documents of boilerplate lines; returns a digest of every cleaned text instead of the text."""
    return dedup_lines(read_table(spark, tables, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
