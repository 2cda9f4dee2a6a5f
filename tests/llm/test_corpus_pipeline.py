"""The pipeline's stages on rows with null and repeated ids. All texts here are made up for the tests."""

import hashlib
import uuid
from collections import Counter

import pytest

import corpus_pipeline
from flightmart.llm import shared
from flightmart.llm.shared import Workspace

DOCS = "doc_id long, text string, source string, n_chars long"


def made_up(spark, rows):
    return spark.createDataFrame([(i, text, source, len(text or "")) for i, text, source in rows], DOCS)


def test_stages_handle_null_and_repeated_ids(spark):
    a, b = (" ".join(f"{x}{k}" for k in range(30)) for x in "ab")
    docs = made_up(spark, [(1, a, "s"), (1, a, "s"), (2, a, "s"), (3, b, "t"), (None, b, "t"), (None, "only here", None),
                           (4, "", "t"), (4, "", "t"), (5, None, "t")])
    mixed = corpus_pipeline.order_by_mix(spark, docs, "")
    assert Counter(mixed.collect()) == Counter(docs.collect())
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, a), (3, b), (None, "only here"), (4, ""), (5, None)])


def test_sequences_follow_the_written_order(spark):
    rows = [(i, f"document {i} " + "some words " * 150, "s", 0) for i in range(60)]
    shuffled = [(i * 37) % 60 for i in range(60)]
    docs = spark.createDataFrame([(*rows[i], at) for at, i in enumerate(shuffled)], DOCS + ", at int")
    written = Workspace(spark, "test").save(docs.repartitionByRange(3, "at").sortWithinPartitions("at").drop("at"), "documents")
    first = {}
    for r in corpus_pipeline.pack(spark, written, "").collect():
        first[r["sequence_id"]] = min(first.get(r["sequence_id"], 60), shuffled.index(r["doc_id"]))
    assert sorted(first) == list(range(len(first))) and len(first) > 10
    assert [first[s] for s in sorted(first)] == sorted(first.values())


def test_columns_may_have_any_name(spark):
    line = "This line stands in very many documents of the corpus."
    names = ["kept", "row", "document", "_row", "slot", "place", "others", "n", "tokens"]
    rows = [(i, f"{line}\nown words {i} {i * 7}", "s", 0, *range(len(names))) for i in range(6)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {n} int" for n in names))
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.order_by_mix):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in out.collect()} == {tuple(range(len(names)))}
        assert out.count() == 6


def test_stages_take_empty_tables(spark):
    none = made_up(spark, [])
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies, corpus_pipeline.order_by_mix, corpus_pipeline.pack):
        written = Workspace(spark, "test").save(none, "documents")
        assert stage(spark, written, "").isEmpty()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.order_by_mix, corpus_pipeline.drop_shared_lines])
def test_stages_leave_no_second_copy_of_the_documents(spark, tmp_path, monkeypatch, stage):
    monkeypatch.setattr(shared, "run_folder", lambda spark, label: str(tmp_path / "runs" / f"{label}-{uuid.uuid4().hex}"))
    line = "This line stands in very many documents of the corpus."
    texts = [f"{line}\n" + " ".join(hashlib.sha256(f"{i // 2} {k}".encode()).hexdigest() for k in range(80)) for i in range(400)]
    made_up(spark, [(i, text + " end" * (i % 2), "s") for i, text in enumerate(texts)]).write.parquet(str(tmp_path / "documents"))
    stage(spark, spark.read.parquet(str(tmp_path / "documents")), "").write.parquet(str(tmp_path / "result"))

    def size(folder):
        return sum(p.stat().st_size for p in (tmp_path / folder).rglob("*.parquet") if p.is_file())

    assert size("result") > 0 and size("runs") < size("documents") / 4
