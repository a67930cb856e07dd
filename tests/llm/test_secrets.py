"""Secret spans against a plain regular-expression search. Every credential here is made up for the tests."""

import hashlib
import random
import re

from tickfold.llm.secrets import document_secrets, without_secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
PLAIN = (
    ("assign", ASSIGN, lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
)


def plain_spans(text):
    found = [
        (m.start(), k, m.end(), name)
        for k, (name, pattern, counts) in enumerate(PLAIN)
        for m in pattern.finditer(text or "")
        if counts(m)
    ]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_plain_kinds_equal_a_regex_search(spark, tmp_path):
    random.seed(5)
    parts = ["password", "Token", "api_key", "SECRET", "=", ": ", '"', "'", " ", "é", "𝒳", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef" * 2, "dead", "beef01", "x_y", ".", "\n", "tok"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(300)]
    texts += [None, "", "token=token: abcdefg", texts[0], texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[1], (2, "token=changed99")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    result = document_secrets(spark, str(tmp_path)).collect()
    assert len(result) == len(rows)
    expected = sorted((i, hashlib.sha256(plain_spans(t).encode()).hexdigest()) for i, t in rows)
    assert sorted((r.doc_id, r.base_sha256) for r in result) == expected
    for row in result:
        own = [s for s in row.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")]
        assert len(own) == row.n_assign + row.n_access + row.n_hex


def test_weak_parts_need_their_counterpart(spark):
    token = "Zq3" * 12
    rows = [
        (1, f"see {token} here", "a"),
        (2, f"login: maria {token} at https://host.example/x", "a"),
        (3, f"login: maria {'word ' * 100}{token}", "a"),
        (4, "login: maria and https://host.example/x", None),
        (None, None, "b"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    texts = {r.doc_id: r.text for r in without_secrets(documents).collect()}
    assert texts == {**{i: t for i, t, _ in rows}, 2: "<secret> <secret> at <secret>"}
    assert without_secrets(documents).columns == documents.columns
    assert without_secrets(documents.limit(0)).count() == 0


def test_long_parts_are_near_at_both_ends(spark):
    rows, expected = [], {}
    for length in (150, 400, 599, 2000):
        for gap in (1, 199, 200, 201):
            token, words = ("Zq3" * length)[:length], ("w " * gap)[: gap - 2]
            for text, masked in (
                (f"{token} {words} login: maria", f"<secret> {words} <secret>"),
                (f"login: maria {words} {token}", f"<secret> {words} <secret>"),
                (f"https://host.example/{token} {words} token: abcdefg", f"<secret> {words} <secret>"),
            ):
                between = len(masked) - 2 * len("<secret>")
                kept = text if "token:" not in text else text.replace("token: abcdefg", "<secret>")
                expected[len(rows)] = masked if between <= 200 else kept
                rows.append((len(rows), text))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_secrets(documents).collect()} == expected
