import math
import zlib

import pandas as pd
import pytest

from tests.comparing import to_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# The insults in this file are made up for the tests.
MODEL = ToxicityModel({"grum": 6.0, "snork ": 3.0}, bias=-4.0, leak=0.01)


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 30)} You {insult} le! {generate_text(-seed - 1, 30)}"


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, label int")


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    text = "Café ok. “GRUMBO” grumbo snork! snorkel\nsnork.x grumpf"
    [actual] = score_toxicity(
        corpus(spark, (1, text)), MODEL, sentence_threshold=0.1
    ).collect()
    sentence_score = 1 / (1 + math.exp(-5))
    assert [text[s.start : s.end] for s in actual.offending] == [
        text[9:32],
        "snork.x grumpf",
    ]
    assert [s.score for s in actual.offending] == pytest.approx(
        [sentence_score, sentence_score]
    )
    assert actual.score == pytest.approx(1 - 0.99 * (1 - sentence_score) ** 2)


def test_model_learns_toxic_sentences_from_document_labels(spark):
    insults = ["grumbo", "grumbat", "grumbish", "snork"]
    examples = [
        (n, make_toxic_text(n, insults[n % 4] if n < 40 else "ba")) for n in range(200)
    ]
    labels_df = make_labels_df(
        spark, [*((n, int(n < 40)) for n in range(200)), (1000, 0), (1001, None)]
    )
    model = fit_toxicity(
        add_conflicting_columns(corpus(spark, *examples, *make_edge_case_rows())),
        labels_df,
    )

    unseen_texts = [
        make_toxic_text(500, "grumbling"),
        make_toxic_text(501, "Snork"),
        make_toxic_text(502, "ba"),
        LONG_TEXT,
    ]
    actual = sorted(
        score_toxicity(corpus(spark, *enumerate(unseen_texts)), model).collect()
    )
    assert [row.score >= 0.7 for row in actual] == [True, True, False, False]
    sentences = [
        unseen_texts[row.doc_id][s.start : s.end]
        for row in actual
        for s in row.offending
    ]
    assert sentences == ["You grumbling le! ", "You Snork le! "]


def test_edge_case_rows_get_leak_score_and_long_texts_are_not_truncated(spark):
    documents_df = add_conflicting_columns(
        corpus(spark, *make_edge_case_rows(), (1, LONG_TEXT + "grum"))
    )
    scored_df = score_toxicity(documents_df, MODEL)
    result_df = scored_df.selectExpr("doc_id", "round(score, 2)", "offending.end")
    expected = [(doc_id, 0.01, []) for doc_id, _ in make_edge_case_rows()]
    assert rows(result_df) == to_multiset(*expected, (1, 0.88, [len(LONG_TEXT) + 4]))
    assert score_toxicity(corpus(spark), MODEL).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0.25), ([(1, 0), (2, 1)], 0.5)]
)
def test_insufficient_labels_give_constant_score(spark, labels, score):
    documents_df = corpus(spark, (1, "fine"), (2, None))
    model = fit_toxicity(documents_df, make_labels_df(spark, labels))
    scores = [row.score for row in score_toxicity(documents_df, model).collect()]
    assert scores == pytest.approx([score, score])


def test_query_is_accurate_on_held_out_labels(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.1"
    labels_pdf = pd.read_parquet(f"{folder}/labels.parquet")
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    # Invert the held-out labels so that leaking them into training would ruin the accuracy.
    labels_pdf.assign(toxic=abs(labels_pdf.toxic - is_held_out)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    result_pdf = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    assert (
        result_pdf.score.between(0, 1).all()
        and (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    )
    held_out_pdf = result_pdf[result_pdf.held_out].merge(labels_pdf)
    assert len(held_out_pdf) == is_held_out.sum()
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.75
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.01
