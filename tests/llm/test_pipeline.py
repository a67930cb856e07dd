"""All stages of the corpus pipeline on a small corpus. Texts, labels and the credential are made up."""

import random

import corpus_pipeline


def test_all_stages_take_effect(spark, tmp_path):
    random.seed(4)
    words = [a + b for a in ("ri", "mo", "ta", "sel", "dor") for b in ("ver", "nin", "le", "gan", "ster", "a", "ish")]

    def prose(n=80):
        return " ".join(random.choices(words, k=n)) + "."

    leak = " ".join(f"question{k}" for k in range(30))
    texts = {i: prose() for i in range(90)}
    texts[70] = texts[20] + " one more"
    texts[71] = texts[20]
    texts[72] = f"{prose()} {leak} {prose()}"
    texts[73] = f"{prose()} password = Zq7Lm2Xv9Tr4Kp8Wd1 {prose()}"
    junk = {i: " ".join(random.choices(["$$$", "<<>>", "!!!1", "#@#", "click", "www"], k=60)) for i in range(100, 160)}
    odd = {200: None, 201: ""}
    rows = [(i, t, "en", None, None, 5) for i, t in (texts | junk | odd).items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in texts), 0) for i in [*texts, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(found) & set(junk)
    assert not {70, 71} & set(found)
    clean = set(texts) - {70, 71, 72, 73}
    assert clean <= set(found)
    assert all(found[i].text == texts[i] and found[i].copies == 1 for i in clean)
    assert "question9" not in (found[72].text if 72 in found else "")
    assert "Zq7Lm2Xv9Tr4Kp8Wd1" not in found[73].text
