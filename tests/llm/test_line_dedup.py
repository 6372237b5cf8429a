import random
from collections import defaultdict

from costloom.llm.line_dedup import boilerplate_lines, remove_boilerplate
from tests.llm.support import index_by_id, sorted_tuples, get_executed_plan


def test_low_precision_sketch_gives_exact_result(documents, as_on_a_cluster):
    rng = random.Random(5)
    lines_by_site = defaultdict(list)
    for num_sites in range(1, 200):
        for site in rng.sample(range(200), num_sites):
            lines_by_site[site].append(f"on {num_sites} sites")
    docs_df = documents(
        [(site, "\n".join(lines), f"s{site}") for site, lines in lines_by_site.items()],
        "host string",
    )
    expected = {
        site: "\n".join(line for line in lines if int(line.split()[1]) < 60)
        for site, lines in lines_by_site.items()
    }
    assert (
        index_by_id(
            remove_boilerplate(docs_df, "host", min_sites=60, sketch_bits=6), "text"
        )
        == expected
    )
    boilerplate_rows = boilerplate_lines(
        docs_df, "host", min_sites=60, sketch_bits=6
    ).collect()
    assert len(boilerplate_rows) == 140 and {row.exact for row in boilerplate_rows} == {
        True,
        False,
    }


def test_removes_lines_by_distinct_site_count_without_python_udfs(documents):
    rows = [
        (1, "Menu\n\nOwn\nOwn\nOwn", "a"),
        (2, "Own\n Menu\r\n\nMenus", "a"),
        (3, "Menu", "b"),
        (4, "\nmenu", "c"),
    ]
    result_df = remove_boilerplate(documents(rows, "source string"), min_sites=2)
    assert index_by_id(result_df, "text", "n_lines", "removed_lines") == {
        1: ("\nOwn\nOwn\nOwn", 5, 1),
        2: ("Own\n\nMenus", 4, 1),
        3: ("", 1, 1),
        4: ("\nmenu", 2, 0),
    }
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_edge_case_rows(documents):
    long_text = "\n".join(f"{line_no}\nAd" for line_no in range(100_000))
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "Ad\nx", None),
        (3, "Ad\nx", None),
        (3, "x\nAd", None),
    ]
    rows += [(None, "y\nAd", "b"), (4, long_text, "c")]
    docs_df = documents(
        [(*row, 1, 2, 3) for row in rows],
        "source string, line int, places int, n_lines int",
    )
    result_df = remove_boilerplate(docs_df, min_sites=2).select(
        "doc_id", "text", "line", "places", "n_lines"
    )
    expected = [
        (1, None, 0),
        (2, "", 1),
        (3, "x", 2),
        (3, "x", 2),
        (3, "x", 2),
        (None, "y", 2),
    ]
    expected.append((4, long_text.replace("\nAd", ""), 200_000))
    assert sorted_tuples(result_df) == sorted_tuples(
        (doc_id, text, 1, 2, num_lines) for doc_id, text, num_lines in expected
    )


def test_empty_table(documents):
    assert remove_boilerplate(documents([], "source string")).isEmpty()
