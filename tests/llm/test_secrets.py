"""Test secret detection and redaction. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlake.llm import jobs, secrets
from tests.builders import physical_plan
from tests.llm.texts import (
    collect_column_by_doc_id,
    documents,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)

RANDOM_KEY = "q7Zp2Lx9Vb4Nm8Kc3Rt6Yw1Hs5Jd0Fg"
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def peak_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    return max(
        -sum(c / window * math.log2(c / window) for c in counts)
        for counts in window_counts
    )


def brute_force_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (regex, group, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    for char_class in secrets.CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{char_class.alphabet}]{{{char_class.window},}}", text
        ):
            is_allowed = any(re.search(regex, match[0]) for regex in secrets.ALLOW_LIST)
            if (
                not is_allowed
                and peak_entropy(match[0], char_class.window) >= char_class.min_bits
            ):
                spans.append((char_class.kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def make_random_texts(n: int) -> list[str]:
    rng = random.Random(4)
    alphabets = [
        "0123456789abcdef",
        string.ascii_uppercase + "234567",
        string.printable[:62],
    ]

    def make_fragment() -> str:
        key = "".join(
            rng.choices(rng.choice(alphabets), k=rng.choice([7, 8, 12, 31, 40]))
        )
        literals = [
            "token",
            "PassWord",
            "api_key",
            "toKen",
            "AKIA",
            "=",
            ": ",
            '"',
            " ",
            "\n",
            "é🍐",
        ]
        return rng.choice([key, key, key, "secret=", "passwd: ", *literals])

    return ["".join(make_fragment() for _ in range(i % 25)) for i in range(n)]


def collect_secret_spans(spark, *texts) -> list[list[tuple]]:
    spans_per_doc = collect_column_by_doc_id(
        secrets.find_secrets(documents(spark, texts)), "secrets"
    )
    return [list(map(tuple, spans)) for spans in spans_per_doc]


def test_job_matches_brute_force_without_python_udf_or_shuffle(spark, tmp_path):
    texts = [None, *make_random_texts(400)]
    corpus = write_corpus(
        tmp_path, documents=[(n, t, None, None, None) for n, t in enumerate(texts)]
    )
    result_df = jobs.secret_scan(spark, corpus)
    assert not uses_python_udf(result_df) and "Exchange" not in physical_plan(result_df)
    seen_kinds = set()
    for row in result_df.collect():
        spans = brute_force_secret_spans(texts[row.doc_id] or "")
        base_spans = ",".join(
            ":".join(map(str, span)) for span in spans if span[0] in BASE_PATTERNS
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            base_spans.count(kind) for kind in BASE_PATTERNS
        ]
        seen_kinds |= {kind for kind, _, _ in spans}
    assert len(seen_kinds) == len(secrets.PATTERNS) + len(secrets.CHARACTER_CLASSES)


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(string.printable[:n], k=20 + 3 * n)) for n in range(1, 60)
    ]
    entropy_df = documents(spark, [*texts, "short"]).withColumn(
        "peak", secrets.max_window_entropy(F.col("text"), 20)
    )
    *entropies, short_text_entropy = collect_column_by_doc_id(entropy_df, "peak")
    assert entropies == pytest.approx(
        [peak_entropy(text, 20) for text in texts], abs=1e-8
    )
    assert short_text_entropy is None


def test_entropy_scan_detects_padded_key_and_skips_allow_list(spark):
    allowed_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quickly/jumping-vex_dwarf/2024-05/v2",
        "3f2b8c1e-9d47-4a60-b5e2-7c08d1f6a394",
        string.ascii_letters + string.digits,
        f"EXAMPLE{RANDOM_KEY}",
    ]
    padded = f"{'a1' * 40}{RANDOM_KEY}{'a1' * 40}"
    key_spans, *other_spans = collect_secret_spans(
        spark, f"🍐 {padded.upper()[:80]}{padded[80:111]}", *allowed_texts
    )
    assert ("entropy_base64", 2, 113) in key_spans and not any(other_spans)


def test_redaction_removes_all_secrets_and_preserves_clean_text(spark):
    texts = [
        f'é token = "{"0f" * 20}" and {RANDOM_KEY}!',
        "clean 🍐",
        None,
        "",
        *make_random_texts(100),
    ]
    redacted = collect_column_by_doc_id(
        secrets.redact_secrets(documents(spark, texts), "#"), "text"
    )
    assert redacted[:4] == ['é #" and #!', "clean 🍐", None, ""]
    for text, result in zip(texts[4:], redacted[4:]):
        secret_offsets = {
            i
            for _, start, end in brute_force_secret_spans(text)
            for i in range(start, end)
        }
        assert result.replace("#", "") == "".join(
            c for i, c in enumerate(text) if i not in secret_offsets
        )


def test_handles_edge_case_rows(spark):
    many_secrets = f"é secret={RANDOM_KEY[:9]} " * 20_000
    blob = "".join(random.Random(6).choices(string.printable[:62], k=200_000))
    texts = [
        None,
        "",
        many_secrets,
        blob,
        "ab_" * 100_000,
        generate_prose(random.Random(7), 100_000) + " AKIA" * 4,
    ]
    assert [len(spans) for spans in collect_secret_spans(spark, *texts)] == [
        0,
        0,
        20_000,
        1,
        0,
        0,
    ]

    docs_df = with_conflicting_columns(documents(spark, [f"token={RANDOM_KEY}"]))
    assert [
        len(row.secrets)
        for row in secrets.find_secrets(docs_df.union(docs_df)).collect()
    ] == [2, 2]
    assert secrets.redact_secrets(docs_df).columns == docs_df.columns
    assert secrets.redact_secrets(documents(spark, [])).isEmpty()
