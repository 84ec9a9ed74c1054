"""Scalar rules on fixed vectors, derived from each rule and its boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions import BrandRules, NoiseTerms
from vitrine.functions import market as M
from vitrine.functions.formatting import format_count, format_decimal, format_money, format_percent
from vitrine.functions.parsing import parse_brl_price, parse_rating


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, value {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("value"))).collect()]


def test_thousands_and_decimal_marks(spark):
    got = _eval(spark, ["12.345.678,9", "7", None, "5,5,5", "0,07", "1.0.0"], parse_brl_price)
    assert got == [pytest.approx(12345678.9), 7.0, None, None, pytest.approx(0.07), 100.0]


def test_price_boundaries(spark):
    got = _eval(spark, ["3.500", "999", "12d", "nan", "", "R$ 3.499", "—", " 2.529 ", "2999.00", "inf", "-1.000"],
                parse_brl_price)
    assert got == [3500.0, 999.0, None, None, None, None, None, 2529.0, 299900.0, None, -1000.0]


def test_rating_cases(spark):
    got = _eval(spark, ["4,8", "4,8 ou", None, "4.5", " 4.6 ", "4,8 ou 5", "+100 vendidos"], parse_rating)
    assert got == [pytest.approx(4.8), pytest.approx(4.8), None, 4.5, pytest.approx(4.6), None, None]


@pytest.mark.parametrize("title, brand", [
    ("", None), (None, None), ("Computador sem marca", None), ("ultrafino lg prateado", "LG"), ("DELL usado", "Dell"),
    ("Dell Programador", "Asus"), ("HP ou Dell", "Dell"), ("Ideapad 3", None), ("CONCÓRDIA C5", "Concórdia"),
])
def test_brand_by_rule_order(spark, title, brand):
    assert _eval(spark, [title], BrandRules().infer) == [brand]


def test_brand_is_idempotent(spark):
    rules = BrandRules()
    got = _eval(spark, list(rules.brands), rules.infer)
    assert got == list(rules.brands)


def test_decomposed_accent_is_not_folded(spark):
    # made-up title: "Concórdia" with the accent as a separate combining mark
    assert _eval(spark, ["CONCO\u0301RDIA C5"], BrandRules().infer) == [None]
    assert _eval(spark, ["Pec\u0327as"], NoiseTerms().matches) == [False]


@pytest.mark.parametrize("title, noisy", [
    ("PEÇAS x", True), ("8GB SSD", True), ("compatible dell", True), ("Capa Para Notebook", True),
    ("Paraíba", False), ("512ssd", False), ("memória", False), ("compatible", False),
    ("Notebook para o trabalho", True), ("Suporte_ergonomico", False), ("tela-15", True),
])
def test_noise_whole_words(spark, title, noisy):
    assert _eval(spark, [title], NoiseTerms().matches) == [noisy]


def test_sales_estimate(spark):
    got = _eval(spark, [None, "em", "4.8", "+1.000", "+1.2 mil vendidos", "5K", "+5mil vendidos", "Novo",
                        "+100 vendidos"], M.sales_estimate)
    assert got == [0.0, 0.0, 4.0, 1.0, 1000.0, 5000.0, 5000.0, 0.0, 100.0]


def test_demand_levels_and_sizes(spark):
    values = [0.0, 99.0, 100.0, 499.0, 500.0, 999.0, 1000.0, 5000.0, 9999.0, 10000.0]
    assert _eval(spark, values, M.demand_level, "double") == [
        "0-100", "0-100", "100-500", "100-500", "500-1k", "500-1k", "1k-5k", "5k-10k", "5k-10k", "10k+"]
    assert _eval(spark, values, M.level_order, "double") == [1, 1, 2, 2, 3, 3, 4, 5, 5, 6]
    assert _eval(spark, values, M.is_high_traction, "double") == [False] * 4 + [True] * 6
    labels = ["0-100", "100-500", "500-1k", "1k-5k", "5k-10k", "10k+"]
    assert _eval(spark, labels, M.demand_size) == [10, 20, 40, 70, 110, 160]


def test_price_segments_and_bands(spark):
    assert _eval(spark, [1999.99, 2000.0, 4999.99, 5000.0, None], M.price_segment, "double") == [
        "Budget", "Mid-range", "Mid-range", "Premium", "Premium"]
    assert _eval(spark, [1999.0, 2000.0, 4000.0, 6000.0, 8000.0, None], M.price_band, "double") == [
        "Até R$2k", "R$2k–4k", "R$4k–6k", "R$6k–8k", "Acima R$8k", "Acima R$8k"]


def test_discounts(spark):
    df = spark.createDataFrame(
        [(0, 2000.0, 1000.0), (1, 1000.0, 2000.0), (2, 0.0, 10.0), (3, None, 10.0), (4, -100.0, -300.0)],
        "i int, old double, new double")
    rows = df.orderBy("i").select(
        M.discount_amount("old", "new").alias("a"), M.discount_pct("old", "new").alias("p")).collect()
    assert [(r.a, r.p) for r in rows] == [(1000.0, 50.0), (0.0, 0.0), (0.0, 0.0), (None, 0.0), (200.0, 0.0)]


def test_clip_rating_keeps_missing(spark):
    assert _eval(spark, [-1.0, 7.0, None, 4.5], M.clip_rating, "double") == [0.0, 5.0, None, 4.5]


def test_formatting_rounds_half_even_on_exact_values(spark):
    values = [1234.565, 4549.5, 2.675, 0.125, 1234567.891]
    assert _eval(spark, values, lambda c: format_money(c, 2), "double") == [
        f"R$ {v:,.2f}" for v in values]
    assert _eval(spark, values, lambda c: format_decimal(c, 2), "double") == [f"{v:,.2f}" for v in values]
    assert _eval(spark, values, lambda c: format_percent(c, 1), "double") == [f"{v:,.1f}%" for v in values]
    assert _eval(spark, [1234, 0, 1000000], format_count, "bigint") == ["1,234", "0", "1,000,000"]
