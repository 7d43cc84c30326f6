"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from voltwarden.plans.reuse import materialize


def test_each_stage_output_on_edge_case_rows(spark, tmp_path):
    passage_a = generate_prose("one", 150)
    passage_b = generate_prose("other", 150)
    original = generate_prose("original", 4000)
    injected_rows = [
        (20, original),
        (21, f"{original} more"),
        (22, f"Th er <{passage_a}> on"),
    ]
    injected_rows += [
        (23, f"He in [{passage_b}] ed"),
        (24, passage_a + passage_b, None, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + injected_rows)
    )
    results = [materialize(docs, str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    raw, identified, deduplicated, trimmed, mixed, packed = (
        collect_rows(result) for result in results
    )

    def count_dropped_ids(before, after):
        return Counter(row[0] for row in before) - Counter(row[0] for row in after)

    assert set(count_dropped_ids(raw, identified)) - {5, 6} == {1, 2, 3, 4} and set(
        identified
    ) <= set(raw)
    assert count_dropped_ids(identified, deduplicated) == {8: 1, 21: 1} and set(
        deduplicated
    ) <= set(identified)
    assert count_dropped_ids(deduplicated, trimmed) == {24: 1}
    changed = {(row[0], row[1], row[4]) for row in set(trimmed) - set(deduplicated)}
    assert changed == {(22, "Th er <> on", 11), (23, "He in [] ed", 11)}
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    first_chunks = [row for row in packed if row[1] == 0]
    assert not count_dropped_ids(mixed, first_chunks) and not count_dropped_ids(
        first_chunks, mixed
    )


def test_packs_sample_corpus_into_complete_sequences(spark, small_dir, tmp_path):
    sequences = corpus_pipeline.run(
        spark, small_dir, str(tmp_path / "sequences")
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert all(
        len(row.ids) == 4 * row.length and row.length.bit_count() == 1
        for row in sequences
    )
    token_counts = Counter()
    for row in sequences:
        token_counts[row.doc_id, row.doc_tokens] += row.length
    assert {
        packed_tokens / doc_tokens
        for (_, doc_tokens), packed_tokens in token_counts.items()
    } == {1, 2}


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_removes_repeated_passage_of_over_fifty_short_words(spark, tmp_path):
    # The passages are synthetic test data.
    long_passage, short_passage = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in [("ä", 51), ("b", 50)]
    )
    wrapped = long_passage.replace(" ", "\n ", 9)
    assert len(wrapped.encode()) < 400
    unchanged_rows = [
        (4, f"one {short_passage} two"),
        (5, f"six {short_passage} ten"),
        (6, None),
        (7, " "),
    ]
    docs = make_documents(
        spark,
        [
            (1, f"é {long_passage} end"),
            (2, f"{wrapped}\tmore"),
            (3, long_passage),
            *unchanged_rows,
        ],
    )
    trimmed_df = corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path))
    assert sorted(collect_rows(trimmed_df.select("doc_id", "text"))) == [
        (1, "é  end"),
        (2, "\tmore"),
        *unchanged_rows,
    ]
