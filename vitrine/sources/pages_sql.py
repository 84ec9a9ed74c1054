"""DuckDB statements of what the page queries return (for tests).

They find elements by the class tokens of their ``class`` attributes with
regular expressions, independently of the HTML parser the library uses.
"""

_PAGES = r"""
p AS (
  SELECT page_id, crawl_id, url, page_no, status, html,
    coalesce(len(list_filter(regexp_extract_all(html, '<li\s[^>]*class="([^"]*)"', 1),
      lambda c: list_contains(string_split_regex(c, '\s+'), 'andes-pagination__button--next')
        AND NOT list_contains(string_split_regex(c, '\s+'), 'andes-pagination__button--disabled'))) > 0, false)
      AS has_next,
    coalesce(len(list_filter(regexp_extract_all(html, '<[a-zA-Z][^>]*\sclass="([^"]*)"', 1),
      lambda c: list_contains(string_split_regex(c, '\s+'), 'ui-search-result__wrapper'))), 0) AS n_cards
  FROM search_pages
)"""

NEXT_PAGE_URLS_SQL = f"""
WITH {_PAGES}
SELECT page_id, crawl_id, CAST(coalesce(page_no, 1) + 1 AS INTEGER) AS next_page_no,
  CASE WHEN strpos(url, '_Desde_') > 0 THEN substr(url, 1, strpos(url, '_Desde_') - 1) ELSE url END
    || '_Desde_' || CAST(50 * coalesce(page_no, 1) + 1 AS VARCHAR) || '_NoIndex_True' AS next_url
FROM p WHERE has_next
"""

CRAWL_PAGE_STATS_SQL = f"""
WITH {_PAGES}
SELECT p.crawl_id, (SELECT min(f.source_file) FROM crawl_files f WHERE f.crawl_id = p.crawl_id) AS source_file,
  count(*) AS pages,
  count(*) FILTER (WHERE html IS NULL OR status <> 200) AS failed,
  count(*) FILTER (WHERE html IS NOT NULL AND n_cards = 0) AS empty,
  sum(n_cards) AS cards,
  count(*) FILTER (WHERE has_next) AS next_links
FROM p GROUP BY p.crawl_id
"""
