"""Manifest, proofs and audit against a recursive tree in plain Python. All texts are made up."""

import random
from hashlib import sha256

import pytest

from tickfold.llm.manifest import audit_documents, completion_log, log_position, prove_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, steps int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    fields = (doc_id, source, lang, n_chars, text)
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(digests):
    """The root, and for each leaf its siblings from the bottom up as (left, right)."""
    steps = [[] for _ in digests]
    at, nodes = list(range(len(digests))), list(digests)
    while len(nodes) > 1:
        for k, own in enumerate(at):
            run = own - own % 3
            steps[k].append(("".join(nodes[run:own]), "".join(nodes[own + 1 : run + 3])))
            at[k] = own // 3
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0], leaf(r)))
        trees[source] = (own, *tree([leaf(r) for r in own]))
    root, above = tree([trees[s][1] for s in sources])
    found = []
    for source, more in zip(sources, above, strict=True):
        own, subroot, steps = trees[source]
        found += [(r[0], leaf(r), subroot, root, path + more) for r, path in zip(own, steps, strict=True)]
    return found


def documents(seed, counts):
    random.seed(seed)
    rows = []
    for source, count in counts.items():
        for _ in range(count):
            text = random.choice([None, "", "one\ntwo", "ünï 𝒳\n", "plain", "x" * 3000])
            rows.append((len(rows) * 7 % 5003, text, random.choice([None, "en", "-"]), source, random.choice([None, 0, 5]), 1))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("height", range(5))
def test_positions_follow_from_subtree_sizes(height):
    for count in {1, 2, 3**height // 2, 3**height - 1, 3**height} - {0}:
        if count > 3**height:
            continue
        leaves = [str(k) for k in range(count)]
        log, nodes = completion_log(leaves, height), leaves
        for level in range(height + 1):
            assert [log[log_position(level, k, count, height)] for k in range(len(nodes))] == nodes
            nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        assert len(set(log)) == len(log)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_equal_recursive_tree(spark, levels):
    rows = documents(levels, {None: 1, "": 2, "web": 82, "Web": 27, "ö": 4, "books": 10, "=": 3})
    rows += [rows[0], (rows[1][0], "another text", "en", rows[1][3], 1, 1)]
    found = prove_documents(spark.createDataFrame(rows, SCHEMA), segment_height=levels).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.steps]) for r in found]
    assert sorted(got) == sorted(expected(rows))


def test_audit_finds_changed_and_missing_documents(spark):
    rows = documents(3, {"a": 40, "b": 1, None: 9})
    changed = {rows[3][0]: "changed", rows[8][0]: None}
    received = [(r[0], changed.get(r[0], r[1]), *r[2:]) for r in rows if r[0] != rows[5][0]]
    found = {r.doc_id: r for r in audit_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(received, SCHEMA)).collect()}
    assert len(found) == len(rows)
    want = {r[0]: r for r in expected(rows)}
    for row in rows:
        own, (_, digest, subroot, root, steps) = found[row[0]], want[row[0]]
        assert (own.leaf, own.subroot, own.root) == (digest, subroot, root)
        assert own.proof_sha256 == h(*(left + right for left, right in steps))
        same = row[0] != rows[5][0] and changed.get(row[0], row[1]) == row[1]
        assert own.verified == same
        assert (own.folded_root == root) == same
    assert found[rows[5][0]].folded_root is None


def test_one_and_no_documents(spark):
    one = spark.createDataFrame([(1, "a", None, None, 1, 1)], SCHEMA)
    row = prove_documents(one).first()
    assert row.leaf == row.subroot == row.root and row.steps == []
    assert prove_documents(one.limit(0)).count() == 0
    assert audit_documents(one, one.limit(0)).first().verified is False
