"""Token totals after inserts, revisions, deletions and repeated commits against a recount."""

import os

from tickfold.llm.token_counts import changes, commit, count_tokens, totals

SCHEMA = "doc_id long, text string, source string, lang string, tokens int"


def test_totals_equal_a_recount(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = f"{tmp_path}/ledger"

    def state(rows):
        return count_tokens(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), ranks, "v1")

    old = [(1, "Hello world", "a", "en"), (2, "", "a", "en"), (3, None, None, "en"), (4, "bye now", "b", None), (4, "bye now", "b", None)]
    new = [(1, "Hello wide, wide world!", "a", "en"), (2, "", "a", "en"), (5, "née 12", None, "fr")]
    commit(changes(None, state(old)), ledger, "first")
    commit(changes(None, state(old)), ledger, "first")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in totals(spark, ledger).collect()}
    assert found == {("a", "en"): (2, 2), (None, "en"): (1, 0), ("b", None): (2, 4)}
    for _ in range(2):
        commit(changes(state(old), state(new)), ledger, "second")
    recount = {}
    for row in state(new).collect():
        documents, tokens = recount.get((row.source, row.lang), (0, 0))
        recount[row.source, row.lang] = (documents + 1, tokens + row.tokens)
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in totals(spark, ledger).collect()} == recount
    commit(changes(state(new), None), ledger, "third")
    assert totals(spark, ledger).count() == 0


def test_name_of_a_batch_without_effect_is_taken(spark, tmp_path):
    counts = "source string, lang string, tokenizer string, tokens long"
    same, other = (spark.createDataFrame([("a", "en", "v1", n)], counts) for n in (5, 7))
    commit(changes(None, same), f"{tmp_path}/ledger", "first")
    commit(changes(same, same), f"{tmp_path}/ledger", "second")
    commit(changes(same.limit(0), None), f"{tmp_path}/ledger", "third")
    for name in ("second", "third"):
        commit(changes(None, other), f"{tmp_path}/ledger", name)
    assert [(r.documents, r.tokens) for r in totals(spark, f"{tmp_path}/ledger").collect()] == [(1, 5)]
