"""The classifiers read texts without spaces as a whole, and learn from a bounded number of bytes."""

import random

from starforge.llm import ordinal, quality_grade, stems, toxicity


def test_every_letter_counts_where_no_spaces_tell_words_apart():
    assert stems.word_stems("Vorlesung am Abend") == (["Vorle", "am", "Abend"], 0)
    assert stems.word_stems("ok 今天天气很好 ok") == (["ok", "ok", "今天天气很", "天天气很好", "天气很好", "气很好", "很好", "好"], 6)


def test_words_inside_long_clauses_are_graded(spark):
    # Chinese clauses made up for this test; the marked ones hold a certain word somewhere after their beginning.
    rng = random.Random(2)
    letters = [chr(0x4E00 + i) for i in range(300)]

    def clause(marked):
        text = rng.choices(letters, k=60)
        if marked:
            at = 20 + rng.randrange(30)
            text[at:at + 2] = ["毒", "语"]
        return "".join(text)

    rows = [(i, clause(i % 2), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_toxicity(table, table.filter("doc_id < 400").select("doc_id", "grade"))
    found = {r.doc_id: r.toxic_probability > 0.5 for r in toxicity.grade_toxicity(table, model).collect()}
    assert sum(found[i] == bool(i % 2) for i in range(400, 600)) >= 190


def test_features_for_training_keep_within_their_bytes(spark, monkeypatch):
    rows = [(i, f"word{i} " * 20, i % 2) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    seen = []
    monkeypatch.setattr(ordinal.OrdinalModel, "fit", classmethod(lambda cls, rows, grades, size: seen.append(rows)))
    each = 8 * len(quality_grade.looks(rows[0][1])[0])
    for limit in (0, 10 * each, 10 ** 9):
        ordinal.fit_on_labels(table, table, quality_grade.looks, quality_grade.BUCKETS, sample_bytes=limit)
    assert [len(r) for r in seen] == [0, 10, 50]
