from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise, product

from pyspark.sql.functions import lit

from marketloom.llm import line_dedup, queries
from marketloom.llm.documents import MAX_DOC_ID
from marketloom.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    lines,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def find_repeated_passage_lines(lines_by_key: dict[tuple, list[str]]) -> set[tuple]:
    """Find by brute force the (key, line number) of each line in a passage of over 50 words that also starts earlier."""
    occurrences = defaultdict(list)
    duplicate_lines = set()
    for key, doc_lines in sorted(lines_by_key.items()):
        for start in (
            line_no for line_no, line in enumerate(doc_lines) if line.split()
        ):
            for earlier_lines, earlier_start in occurrences[doc_lines[start]]:
                n_words = 0
                for end, (line, earlier_line) in enumerate(
                    zip(doc_lines[start:], earlier_lines[earlier_start:]), start
                ):
                    if line != earlier_line:
                        break
                    n_words += len(line.split())
                    if n_words > 50 and line.split():
                        duplicate_lines |= {
                            (key, line_no) for line_no in range(start, end + 1)
                        }
            occurrences[doc_lines[start]].append((doc_lines, start))
    return duplicate_lines


def deduplicate_sequentially(docs_df) -> set[tuple]:
    """Remove duplicate multi-line chunks and repeated passages in order, keeping the first occurrence of each."""
    seen_chunks, duplicate_lines, lines_by_key = set(), set(), defaultdict(list)
    for row in sorted(set(line_chunks(docs_df).collect())):
        key = row.doc_key, row.text_key
        lines_by_key[key] += row.chunk.split("\n")
        is_multi_line = (
            sum(bool(line.strip(" \t\r\x0b\x0c")) for line in row.chunk.split("\n")) > 1
        )
        if is_multi_line and row.chunk in seen_chunks:
            duplicate_lines |= {
                (key, row.first_line + offset) for offset in range(row.n_lines)
            }
        seen_chunks.add(row.chunk)
    duplicate_lines |= find_repeated_passage_lines(lines_by_key)
    retained_lines = {
        key: [
            line
            for line_no, line in enumerate(doc_lines)
            if (key, line_no) not in duplicate_lines
        ]
        for key, doc_lines in lines_by_key.items()
    }
    return {
        (None if key == MAX_DOC_ID else key, "\n".join(doc_lines))
        for (key, _), doc_lines in retained_lines.items()
    }


def make_random_length_lines(seed: object, n_lines: int, n_words: int) -> list[str]:
    """Generate `n_words` words and split them into `n_lines` lines at random positions."""
    words = generate_text(seed, n_words).split()
    boundaries = [
        0,
        *sorted(random.Random(str(seed)).sample(range(1, n_words), n_lines - 1)),
        n_words,
    ]
    return [" ".join(words[start:end]) for start, end in pairwise(boundaries)]


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    passage = lines("passage", 60)
    rows = [(shift, "\n".join([*lines(shift, shift), *passage])) for shift in range(6)]
    chunks = defaultdict(list)
    for row in (
        line_chunks(create_documents_df(spark, rows)).orderBy("first_line").collect()
    ):
        assert row.n_lines == row.chunk.count("\n") + 1 >= 2
        chunks[row.doc_key].append(row.chunk)
    assert {doc_id: "\n".join(parts) for doc_id, parts in chunks.items()} == dict(rows)
    common_chunks = set.intersection(*map(set, chunks.values()))
    assert (
        len(common_chunks) > 10
        and sum(chunk.count("\n") + 1 for chunk in common_chunks) >= 54
    )


def test_removes_later_duplicates_but_keeps_single_repeated_lines(spark):
    text = "\n".join(lines("copied", 9))
    notice = "All rights reserved."
    unique_texts = {
        doc_id: "\n".join([*lines(doc_id, 3), notice, "", ""]) for doc_id in (3, 4)
    }
    rows = [
        (2, text),
        (1, text),
        *unique_texts.items(),
        (5, notice),
        (6, notice),
        (7, None),
    ]
    result_df = remove_repeated_chunks(create_documents_df(spark, rows)).select(
        "doc_id", "text", "n_lines_removed"
    )
    assert to_multiset(result_df) == to_multiset(
        [(2, "", 9), *((doc_id, text, 0) for doc_id, text in rows[1:])]
    )


def test_fully_removes_duplicate_passages_over_fifty_words_at_any_position(spark):
    rows, expected = [], []
    for seed in product(range(1, 9), (51, 60, 200, 600), range(3)):
        passage = make_random_length_lines(seed, *seed[:2])
        for copy_index, (n_before, n_after) in enumerate(
            [(2, 2), (0, 3), (3, 0), (1, 4), (0, 0)]
        ):
            doc_id = len(rows)
            before = lines(("before", doc_id), n_before)
            after = lines(("after", doc_id), n_after, 70)
            rows.append((doc_id, "\n".join([*before, *passage, *after])))
            expected.append(
                (doc_id, "\n".join([*before, *after]), 1, len(passage))
                if copy_index
                else (*rows[-1], 0, 0)
            )
    assert to_multiset(
        remove_repeated_chunks(create_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_handles_word_threshold_blank_lines_and_intra_document_duplicates(spark):
    at_threshold = generate_text("fifty", 50)
    long_line = generate_text("one", 51)
    other_long_line = generate_text("other", 51)
    repeated_line = generate_text("inner", 51)
    rows = [
        (1, f" {at_threshold}  "),
        (2, f" {at_threshold}  "),
        (3, f"a\nTitle\n{long_line}\n\n \n{other_long_line}\nEnd\nb"),
        (4, f"c\nTitle\n{long_line}\n\n \n{other_long_line}\nEnd\nd"),
        (5, f"{repeated_line}\ne\n{repeated_line}\nf\n{repeated_line}"),
        (6, "g" + "\n" * 50_000 + long_line),
    ]
    expected = [
        (4, "c\nd", 1, 6),
        (5, f"{repeated_line}\ne\nf", 2, 2),
        (6, "g" + "\n" * 49_999, 1, 1),
    ]
    assert to_multiset(
        remove_repeated_chunks(create_documents_df(spark, rows))
    ) == to_multiset([*((*row, 0, 0) for row in rows[:3]), *expected])


def test_matches_sequential_dedup_even_if_all_hashes_collide(spark, monkeypatch):
    rng = random.Random(8)
    passages = [lines(seed, 3 + 2 * seed) for seed in range(8)] + [
        ["same"] * 9,
        ["", " ", ""],
    ]
    rows = make_edge_case_rows()
    for doc_id in range(60):
        rows.append(
            (
                doc_id,
                "\n".join(
                    sum(rng.choices([*passages, lines(("own", doc_id), 4)], k=4), [])
                ),
            )
        )
    line_pool = [
        generate_text(n_words, n_words) for n_words in (0, 1, 10, 25, 26, 50, 51, 90)
    ]
    rows += [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for doc_id in range(100, 160)
    ]
    docs_df = create_documents_df(spark, rows, "chunk", "removed", "lines", "row")
    expected = deduplicate_sequentially(docs_df) | {
        row for row in rows if row[1] is None
    }
    assert (
        set(to_multiset(remove_repeated_chunks(docs_df).select("doc_id", "text")))
        == expected
    )

    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: line_chunks(*args).withColumn("chunk_hash", lit(1)),
    )
    original_passage_chunks = line_dedup.passage_chunks
    monkeypatch.setattr(
        line_dedup,
        "passage_chunks",
        lambda df: original_passage_chunks(df).withColumn("chunk_hash", lit(1)),
    )
    result = remove_repeated_chunks(docs_df).collect()
    assert {(row.doc_id, row.text) for row in result} == expected
    assert len(result) == len(rows) and {
        (row.chunk, row.removed, row.row) for row in result
    } == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_dedup_preserves_all_distinct_lines(spark, sample_dir):
    input_lines = [
        line
        for (text,) in read_table_rows(sample_dir, "documents", "text")
        for line in text.split("\n")
    ]
    result = queries.deduplicated_lines(spark, sample_dir).collect()
    output_lines = [line for row in result if row.text for line in row.text.split("\n")]
    assert set(output_lines) == set(input_lines)
    assert (
        len(input_lines) - len(output_lines)
        == sum(row.n_lines_removed for row in result)
        > 0
    )
