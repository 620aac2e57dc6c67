"""Labels that travel from a clear mention to unclear ones, on texts made up for the tests."""

from __future__ import annotations

import os

import pytest

from beanline.llm import personal_data


@pytest.fixture(scope="module")
def field(spark):
    return personal_data.train_field(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")))


@pytest.mark.parametrize("clear", [0, 60, 119])
def test_one_clear_mention_among_many(field, clear):
    # An invented phone number, once with its plus sign.
    text = " ".join(f"call {'+' * (i == clear)}14155550123 for beans" for i in range(120))
    (found, added), = personal_data.find_spans([text], field)
    assert len(found) == 1 and len(added) == 119
    assert "4155550123" not in personal_data.mask_text(text, found + added)


def test_a_few_equal_digits_are_no_link(field):
    # Invented numbers: a phone, an order that begins like it, and the phone without its plus sign.
    text = "call +14155550123 about order 141555998877 or call 14155550123 again"
    (found, added), = personal_data.find_spans([text], field)
    assert personal_data.mask_text(text, found + added) == "call <phone> about order 141555998877 or call <phone> again"


def test_the_training_sample_stays_small(spark):
    docs = spark.range(30_000).selectExpr("concat('number ', id % 20000) AS text")
    assert personal_data.SAMPLE_DOCUMENTS < personal_data._few_texts(docs).count() < 3 * personal_data.SAMPLE_DOCUMENTS
    assert personal_data._few_texts(docs.limit(100)).count() == 100


def test_messages_reach_the_end_of_a_long_chain():
    """Tokens that always agree with their neighbour, and a given one at the start."""
    field = personal_data.SkipChainField()
    field.chain[:] = -20
    field.chain[range(5), range(5)] = 20
    n = 300
    tokens = personal_data.Tokens([(i, i + 1) for i in range(n)], [personal_data._features("")] * n, [4] + [-1] * (n - 1), [(i, i + 1) for i in range(n - 1)], [])
    assert (field.marginals([tokens]).argmax(axis=1) == 4).all()
