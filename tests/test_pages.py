"""Search pages: cards rendered to HTML come back as the same raw rows.

All pages here are made up for the tests.
"""

from __future__ import annotations

import html as htmllib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.sources import pages as P
from vitrine.sources.html_cards import _TreeBuilder, parse_html, parse_page
from vitrine.streaming.pages import PAGE


def card(name=None, brand=None, seller=None, labels=(), old=None, new=None, url=None, style=0):
    e = htmllib.escape
    parts = ['<li class="ui-search-layout__item"><div class="ui-search-result__wrapper"><div class="poly-card">']
    if brand is not None:
        tag = '<span class="poly-component__brand">' if style % 2 == 0 else \
            '<span class="ui-search-item__brand-discoverability x">'
        parts.append(f"{tag}{e(brand)}</span>")
    if name is not None:
        if style % 3 == 0:
            parts.append(f'<h3><a class="poly-component__title" href="{e(url or "")}">{e(name)}</a></h3>')
        elif style % 3 == 1:
            parts.append(f'<h2 class="poly-component__title">{e(name)}</h2>'
                         f'<a class="ui-search-link" href="{e(url or "")}"><img src="i.webp"></a>')
        else:
            parts.append(f'<h2 class="ui-search-item__title">{e(name)}</h2>'
                         f'<a class="ui-search-link" href="{e(url or "")}">x</a>')
    if seller is not None:
        parts.append(f'<span class="poly-component__seller">{e(seller)}</span>')
    if labels:
        parts.append('<div class="poly-component__reviews">' + "".join(
            f'<span class="poly-phrase-label">{e(t)}</span><span class="andes-visually-hidden">x</span>'
            for t in labels) + "</div>")
    if old is not None:
        parts.append('<s class="andes-money-amount andes-money-amount--previous"><span class="andes-money-amount__'
                     f'currency-symbol">R$</span><span class="andes-money-amount__fraction">{e(old)}</span></s>')
    if new is not None:
        if style % 3 == 0:
            inner = f'<span class="andes-money-amount andes-money-amount--current"><span class="andes-money-amount__' \
                    f'fraction">{e(new)}</span><span class="andes-money-amount__cents">90</span></span>'
            parts.append(f'<div class="poly-price__current">{inner}</div>')
        elif style % 3 == 1:
            parts.append('<div class="poly-price__current"><span class="andes-money-amount"><span class="andes-money-'
                         f'amount__fraction">{e(new)}</span></span></div>')
        else:
            parts.append(f'<span class="andes-money-amount"><span class="andes-money-amount__fraction">{e(new)}'
                         '</span></span>')
    parts.append("</div></div></li>")
    return "".join(parts)


def page(cards, next_button="enabled"):
    nav = ""
    if next_button == "enabled":
        nav = '<li class="andes-pagination__button andes-pagination__button--next"><a href="#">Seguinte</a></li>'
    elif next_button == "disabled":
        nav = ('<li class="andes-pagination__button andes-pagination__button--next '
               'andes-pagination__button--disabled"><a>Seguinte</a></li>')
    return ('<!DOCTYPE html><html><head><meta charset="utf-8"><title>t</title></head><body><main><ol>'
            + "".join(cards) + f'</ol><nav><ul class="andes-pagination">{nav}</ul></nav></main></body></html>')


ROWS = [
    dict(name="Notebook Dell Inspiron 15", brand="DELL", seller="Loja A", labels=("4.7", "+100 vendidos"),
         old="3.999", new="3.499", url="https://example.com/item/1?a=1&b=2"),
    dict(name="MacBook Air 13 \"M2\" & <Pro>", brand=None, seller=None, labels=("+5mil vendidos",), old=None,
         new="8.999", url="https://example.com/item/2"),
    dict(name="Notebook Ação Çedilha", brand="Genérica", seller="Loja B ", labels=(), old="2.499", new=None,
         url="https://example.com/item/3"),
    dict(),
]


def expected(row):
    labels = row.get("labels", ())
    return {
        "name": row.get("name"), "brand": row.get("brand"), "seller": row.get("seller"),
        "reviews_rating_number": labels[0] if labels else None,
        "sales_bucket": labels[-1] if labels else None,
        "old_money": row.get("old"), "new_money": row.get("new"), "url": row.get("url"),
    }


def test_cards_round_trip_with_every_fallback():
    for style in range(6):
        html = page([card(style=style, **r) for r in ROWS])
        has_next, cards = parse_page(html)
        assert has_next
        assert cards == [expected(r) for r in ROWS], style


def test_next_button_states_and_missing_pages():
    assert parse_page(page([], "disabled")) == (False, [])
    assert parse_page(page([], "none")) == (False, [])
    assert parse_page(None) == (False, [])


def test_unclosed_tags_close_at_parent_end():
    broken = ('<div class="ui-search-result__wrapper"><span class="poly-component__seller">Loja X'
              '<h2 class="poly-component__title">Notebook Y</div>'
              '<div class="ui-search-result__wrapper"><span class="poly-component__seller">Loja Z</span></div>')
    _, cards = parse_page(broken)
    assert [c["seller"] for c in cards] == ["Loja X", "Loja Z"]
    assert cards[0]["name"] == "Notebook Y" and cards[1]["name"] is None


def test_instalment_is_the_only_price():
    html = ('<div class="ui-search-result__wrapper"><span class="poly-price__installments">em '
            '<span class="andes-money-amount"><span class="andes-money-amount__fraction">10</span></span>x</span>'
            '<s class="andes-money-amount andes-money-amount--previous"><span class="andes-money-amount__fraction">'
            '1.999</span></s></div>')
    _, cards = parse_page(html)
    assert (cards[0]["old_money"], cards[0]["new_money"]) == ("1.999", "10")


def test_plain_and_other_markup_give_the_same_tree():
    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.classes, node.href, [tree(c) for c in node.children])

    pieces = ['<div class="a b">', "</div>", '<a href="x&amp;y">', "<a href='u>v'>", "</a>", "a > b &lt c", " < ", "<br/>", "<!-- a > b -->",
              "<script>if (a<b) '</div>' </script>", "<!DOCTYPE html>", '<p class=x title="', "<I CLASS=\"c\">", "</i >", "<title>", "</title>"]
    draw = random.Random(3)
    for _ in range(3000):
        html = "".join(draw.choices(pieces, k=8))
        general = _TreeBuilder()
        general.feed(html)
        general.close()
        assert tree(parse_html(html)) == tree(general.root), html


def test_pages_are_parsed_a_few_at_a_time():
    batch = pa.record_batch([pa.array(range(100)), pa.array([page([card(name="N")])] * 99 + [None])], names=["page_id", "html"])
    parsed = list(P._parse_batches(iter([batch])))
    assert max(b.num_rows for b in parsed) <= 32
    assert [i for b in parsed for i in b.column("page_id").to_pylist()] == list(range(100))
    assert sum(len(cards) for b in parsed for cards in b.column("cards").to_pylist()) == 99


def test_spark_jobs_over_pages(spark):
    html1 = page([card(style=i, **r) for i, r in enumerate(ROWS)])
    html2 = page([], "disabled")
    pages = spark.createDataFrame(
        [(1, 7, "https://example.com/list/", None, 200, html1),
         (2, 7, "https://example.com/list/_Desde_51_NoIndex_True", 2, 200, html1),
         (3, 7, "https://example.com/list/_Desde_101_NoIndex_True", 3, 200, html2),
         (4, 8, "https://example.com/other", None, 500, None)],
        "page_id long, crawl_id long, url string, page_no int, status int, html string")
    cards = P.extract_listing_cards(pages)
    assert cards.count() == 8
    first = cards.filter(F.col("page_id") == 1).orderBy("card_pos").collect()
    assert [r.card_pos for r in first] == [1, 2, 3, 4]
    assert {k: first[0][k] for k in expected(ROWS[0])} == expected(ROWS[0])
    nxt = {r.page_id: (r.next_page_no, r.next_url) for r in P.next_page_urls(pages).collect()}
    assert nxt == {1: (2, "https://example.com/list/_Desde_51_NoIndex_True"),
                   2: (3, "https://example.com/list/_Desde_101_NoIndex_True")}
    files = spark.createDataFrame([("notebooks_x.jsonl", 7)], "source_file string, crawl_id long")
    stats = {r.crawl_id: tuple(r)[1:] for r in P.crawl_page_stats(pages, files).collect()}
    assert stats == {7: ("notebooks_x.jsonl", 3, 0, 1, 8, 2), 8: (None, 1, 1, 0, 0, 0)}


def test_snapshot_leaves_out_unknown_crawls_and_numbers_lines(spark):
    import datetime as dt
    import tempfile

    from vitrine.sources.snapshots import crawl_cards, read_raw_snapshot, write_raw_snapshot

    html = page([card(style=0, **r) for r in ROWS[:3]])
    t0 = dt.datetime(2024, 5, 1, 10, 30, 15)
    pages = spark.createDataFrame(
        [(2, 7, t0 + dt.timedelta(seconds=5), html), (1, 7, t0 + dt.timedelta(seconds=9), html),
         (3, 9, t0, html)],
        "page_id long, crawl_id long, fetched_at timestamp_ntz, html string")
    files = spark.createDataFrame([("notebooks_20240501_1030.jsonl.tmp", 7, t0)],
                                  "source_file string, crawl_id long, crawled_at timestamp_ntz")
    root = tempfile.mkdtemp(prefix="snap-")
    write_raw_snapshot(crawl_cards(pages, files), root + "/raw")
    back = read_raw_snapshot(spark, root + "/raw").orderBy("line_no").collect()
    assert {r.source_file for r in back} == {"notebooks_20240501_1030.jsonl"}
    assert [r.line_no for r in back] == [1, 2, 3, 4, 5, 6]
    assert [r.url for r in back] == [ROWS[i]["url"] for i in (0, 1, 2, 0, 1, 2)]
    assert back[2].old_money == "2.499" and back[2].new_money is None and back[1].brand is None


def test_a_task_never_gets_all_pages(spark):
    pages = spark.range(40 * P.TASK_PAGES).selectExpr("id AS page_id", "CAST(NULL AS STRING) AS html")
    per_task = P.parse_pages(pages).selectExpr("spark_partition_id() AS task").groupBy("task").count()
    assert per_task.agg({"count": "max"}).first()[0] < 2 * P.TASK_PAGES


def test_streamed_pages_of_one_file_are_parsed_by_many_tasks(spark, tmp_path):
    plan = P.parse_pages(spark.readStream.schema(PAGE).parquet(str(tmp_path)))._jdf.queryExecution().analyzed().toString()
    assert plan.index("MapInArrow") < plan.index("RepartitionByExpression [page_id")
