import pytest
from pyspark.sql.functions import expr, lit

from pointframe.llm.boilerplate import remove_boilerplate, url_host
from pointframe.plans.execution import create_local_dataframe
from tests.helpers import assert_same_rows, sorted_rows


@pytest.mark.usefixtures("either_join")
def test_removes_only_lines_above_max_ratio_per_host(spark):
    def make_pages(host, n_with_menu):
        texts = [
            f"own {i}\n\n Menu\r\nown {i}" if i < n_with_menu else f"own {i}"
            for i in range(10)
        ]
        return [(f"https://{host}/{i}", text) for i, text in enumerate(texts)]

    pages = create_local_dataframe(
        spark,
        make_pages("A.example", 4) + make_pages("b.example", 3),
        "url string, text string",
    )
    cleaned = remove_boilerplate(pages, url_host("url"), max_ratio=0.3)
    expected = [
        (f"https://A.example/{i}", f"own {i}\n\nown {i}", 4, 1) for i in range(4)
    ]
    assert sorted_rows(cleaned.filter("n_dropped > 0")) == expected
    assert cleaned.join(pages, ["url", "text"]).count() == 16


def test_counts_lines_once_per_page_and_skips_small_hosts(spark):
    pages = create_local_dataframe(
        spark,
        [("a", "x\nx\nx\nx"), ("a", "x\ny"), ("b", "x")],
        "host string, text string",
    )
    assert sorted_rows(
        remove_boilerplate(pages, "host"), "host", "text"
    ) == sorted_rows(pages)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (None, "ad"),
        (None, "ad"),
        (None, f"ad\n{long_page}\nad"),
        (None, None),
        (None, ""),
        ("", "ad"),
    ]
    pages = create_local_dataframe(spark, rows, "site string, text string").withColumns(
        {"n_lines": lit("x"), "row": lit(7)}
    )
    expected = [(None, "", 7, 1, 1)] * 2 + [(None, long_page, 7, 50_002, 2)]
    expected += [(None, None, 7, 0, 0), (None, "", 7, 0, 0), ("", "ad", 7, 1, 0)]
    assert_same_rows(remove_boilerplate(pages, "site"), expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("extra", ["current_timestamp()", "parse_json('[1]')"])
def test_extra_columns_do_not_affect_result(spark, extra):
    texts = ["menu\ncopied"] * 2 + [f"menu\nown {i}" for i in range(4)]
    pages = create_local_dataframe(
        spark, [("a", text) for text in texts], "host string, text string"
    )
    cleaned = remove_boilerplate(pages.withColumn("extra", expr(extra)), "host")
    assert sorted_rows(cleaned, "text", "n_dropped") == [
        (text.removeprefix("menu\n"), 1) for text in texts
    ]
