import random
import re

import pytest

from cartlake.llm import jobs
from cartlake.llm.license_templates import NOTICES, Template
from cartlake.llm.licenses import find_licenses
from tests.builders import make_df, collect_sorted
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_column_by_doc_id,
    documents,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)

LICENSE_BY_PHRASE = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_NOTICE_WORDS = next(
    notice.text for notice in NOTICES if notice.label == "bsd"
).split()


def tokenize(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_license_scan(text: str) -> tuple:
    words = tokenize(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_BY_PHRASE.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_phrase_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "MIT",
        "mit",
        "MİT",
        "License",
        "license",
        "licenses",
        "Apache",
        "general public",
        "é",
    ]
    separators = [" ", " ", "\n", "-", "_", "\xa0", ""]
    texts = [None] + [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 40))
        for n in range(300)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, t, None, None, None) for n, t in enumerate(texts)]
    )
    result_df = jobs.license_scan(spark, corpus_dir)
    actual = collect_sorted(result_df)
    assert [row[1:6] for row in actual] == [
        brute_force_license_scan(text or "") for text in texts
    ]
    assert all(row[6] == row[5] and row[7] == bool(row[2]) for row in actual)
    assert not uses_python_udf(result_df)


def test_detects_every_notice_at_correct_offset(spark, nothing_broadcast):
    rng = random.Random(9)
    texts = [
        f"{generate_prose(rng, 30)} {notice.text.upper()} {generate_prose(rng, 30)}"
        for notice in NOTICES
    ]
    for notice, spans in zip(
        NOTICES,
        collect_column_by_doc_id(find_licenses(documents(spark, texts)), "spans"),
    ):
        assert (30, len(tokenize(notice.text)), notice.name, notice.label, 1.0) in map(
            tuple, spans
        )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    n = len(BSD_NOTICE_WORDS)
    variants = {
        "two insertions and a deletion": [
            *BSD_NOTICE_WORDS[:10],
            "very",
            "kindly",
            *BSD_NOTICE_WORDS[10:25],
            *BSD_NOTICE_WORDS[26:],
        ],
        "twice in a row": BSD_NOTICE_WORDS * 2,
        "half of it": BSD_NOTICE_WORDS[: n // 2],
        "thirds in another order": BSD_NOTICE_WORDS[26:]
        + BSD_NOTICE_WORDS[13:26]
        + BSD_NOTICE_WORDS[:13],
    }
    actual = collect_column_by_doc_id(
        find_licenses(documents(spark, map(" ".join, variants.values()))), "spans"
    )
    assert [
        [(s.first_word, s.n_words, s.similarity) for s in spans] for spans in actual
    ] == [
        [(0, n + 1, pytest.approx(1 - 3 / (n + 1)))],
        [(0, n, 1.0), (n, n, 1.0)],
        [],
        [],
    ]


def test_handles_edge_case_rows(spark):
    long_text = (
        "MIT license " * 5000
        + generate_prose(random.Random(10), 200_000)
        + " Apache License"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "mit license"),
        (3, "CC BY-SA"),
        (3, "CC BY-SA"),
        (4, long_text),
    ]
    result_df = find_licenses(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    )
    assert collect_sorted(result_df.selectExpr("doc_id", "n_words", "size(spans)")) == [
        (None, 2, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 1),
        (4, 210_002, 5001),
    ]
    assert find_licenses(documents(spark, [])).isEmpty()


def test_supports_custom_templates(spark):
    docs = documents(spark, ["under the WTFPL, of course"])
    (spans,) = collect_column_by_doc_id(
        find_licenses(docs, [Template("name", "wtfpl", "WTFPL", 1.0)]), "spans"
    )
    assert list(map(tuple, spans)) == [(2, 1, "name", "wtfpl", 1.0)]
    with pytest.raises(ValueError, match="no words"):
        find_licenses(docs, [Template("empty", "none", "...")])
