"""Tests for reading folders, databases and saved text files."""

from __future__ import annotations

from datetime import datetime
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from campusmeter.plans.attribution.people import classify_departments
from campusmeter.plans.monitoring.availability import extract_availability
from campusmeter.plans.attribution.projects import with_research_faculty
from campusmeter.plans.operations.export_folder import load_exports
from campusmeter.plans.operations.landing import IncompleteCopyError, scan_sources
from campusmeter.sinks.tables import StoredTable
from campusmeter.sources import cluster_exports, rules
from campusmeter.sources.saved_files import get_valid_rows, get_rejected_rows
from campusmeter.sources.schemas import (
    CONTROL_COLUMNS,
    REPLICA_TABLE,
    SCHEMAS,
    SchemaMismatch,
    check_schema,
)
from campusmeter.sources.tables import read_table
from tests.awkward import ROSTERS, USAGE
from tests.support import (
    assert_same_table,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
    get_sample_source,
    build_saved_file_rows,
    write_source,
)


def test_schema_check_reports_all_mismatches(spark):
    df = create_dataframe(
        spark, "id int, collection_id bigint, institution_code int, note string", []
    )
    with pytest.raises(
        SchemaMismatch,
        match="id should be bigint but is int; faculty_code .* missing; note is not",
    ):
        check_schema("storage_requests", df.schema, allow_extra=False)


@pytest.mark.parametrize(
    "table", ["storage_readings", "hpc_jobs", "projects", "storage_collections"]
)
def test_partitioned_jdbc_read_returns_all_rows(spark, awkward, table):
    jdbc_url = f"jdbc:derby:memory:{table};create=true"
    source_df = read_table(spark, awkward, table)
    json_columns = {
        column: F.to_json(column)
        for column, dtype in source_df.dtypes
        if dtype.startswith("array")
    }
    writer = source_df.withColumns(json_columns).coalesce(1).write
    if table == "projects":
        writer = writer.option("createTableColumnTypes", "id VARCHAR(64)")
    writer.jdbc(jdbc_url, table)
    jdbc_df = read_table(spark, jdbc_url, table)
    assert jdbc_df.rdd.getNumPartitions() > 1
    assert_same_table(jdbc_df.toArrow(), source_df.toArrow())


def test_full_reload_replaces_landed_tables_with_exact_copies(spark, runs):
    first_run = runs("scan_sources")
    rerun_df = scan_sources(
        spark, first_run.source, store=first_run.store.root, everything=True
    )
    assert_same_table(rerun_df.toArrow(), first_run.result)
    for table in SCHEMAS.keys() - {REPLICA_TABLE}:
        landed_df, source_df = (
            read_table(spark, source, table)
            for source in (f"landed:{first_run.store.root}", first_run.source)
        )
        assert_same_table(landed_df.toArrow(), source_df.toArrow())


def test_incomplete_copy_raises_and_preserves_landed_tables(
    spark, awkward, store, monkeypatch
):
    previous_source = get_sample_source("sf0.001")
    original_draft = StoredTable.draft
    scan_sources(spark, previous_source, store=store.root)

    def lossy_draft(table, rows):
        is_target_table = table.path == f"{store.root}/tables/landed_hpc_jobs"
        return original_draft(
            table, rows.filter("job_id <> 100") if is_target_table else rows
        )

    monkeypatch.setattr(StoredTable, "draft", lossy_draft)
    with pytest.raises(IncompleteCopyError, match="hpc_jobs"):
        scan_sources(spark, awkward, store=store.root)
    for table in CONTROL_COLUMNS:
        landed_df, source_df = (
            read_table(spark, source, table)
            for source in (f"landed:{store.root}", previous_source)
        )
        assert_same_table(landed_df.toArrow(), source_df.toArrow())


def test_rules_apply_in_priority_order(spark):
    prefixes = {3: ("06", "FoS"), 2: ("06", "MSE"), 1: ("1", "VAS")}
    rows = [(priority, "research_prefix", *rule) for priority, rule in prefixes.items()]
    loaded_rules = rules.Rules.load(create_dataframe(spark, "site_lookups", rows))
    labelled_df = with_research_faculty(
        create_dataframe(spark, "for_code string", [("0601",), ("106",), ("2",)]),
        loaded_rules,
    )
    assert collect_sorted_rows(labelled_df) == [
        ("0601", "MSE"),
        ("106", "VAS"),
        ("2", "Unknown"),
    ]


def test_classifies_departments_with_large_alias_lookup(spark, tmp_path):
    aliases = [(i, "department_alias", f"unit {i}", "MSE") for i in range(10_000)]
    aliases += [
        (10_000, "department_alias", "last", "VAS"),
        (10_001, "department_alias", "unit 7", "ABP"),
    ]
    accounts = [
        {"id": i, "service": "hpc", "department": text}
        for i, text in enumerate(["Last", "unit 7", "unit"])
    ]
    classified_df = classify_departments(
        spark, write_source(tmp_path, site_lookups=aliases, user_accounts=accounts)
    )
    assert collect_sorted_rows(classified_df, "user_id", "text_faculty") == [
        (0, "VAS"),
        (1, "MSE"),
        (2, "Unknown"),
    ]


def test_parses_rosters_from_files_on_disk(store, tmp_path):
    folder = tmp_path / "inbox" / "kind=roster" / "quarter=2018Q1"
    folder.mkdir(parents=True)
    for file_id, body in ((9, ROSTERS[0]), (10, ROSTERS[1])):
        (folder / f"{file_id}_20180331T235959.csv").write_bytes(body.encode())
    files_df = load_exports(store, str(tmp_path / "inbox"))
    assert set(collect_sorted_rows(files_df, "saved_at")) == {
        (datetime(2018, 3, 31, 23, 59, 59),)
    }
    assert collect_sorted_rows(cluster_exports.parse_roster(files_df)) == [
        ("2018Q1", "ada", "Ada@unihome.example", "Åda", "none"),
        ("2018Q1", "bo", "bo@unihome.example", 'Bo "B", Jr', "Botany"),
        ("2018Q1", "cy", "", "Cy", "btany"),
        ("2018Q1", "gus", "", "", ""),
    ]


def test_usage_lines_with_login_are_split_into_valid_and_rejected(spark):
    usage_df = cluster_exports.parse_usage(
        create_dataframe(spark, "saved_files", build_saved_file_rows("usage", USAGE[0]))
    )
    assert [
        line_no
        for (line_no,) in collect_sorted_rows(get_valid_rows(usage_df), "line_no")
    ] == [4, 5, 6, 7, 8, 13, 14]
    assert [
        line_no
        for (line_no,) in collect_sorted_rows(get_rejected_rows(usage_df), "line_no")
    ] == [9, 10, 11, 12]


def test_extracts_availability_from_malformed_html(spark, store, tmp_path):
    # Synthetic pages; the first is deliberately malformed.
    states = (
        "<td>99.5% (99.5%)<td><b>0.5%</b> (x)</td><TD>0%</TD><td>0% a b</td><td>0%</td>"
    )
    page = f"""<!-- <div class=dataTitle>Service State Breakdowns</div> -->
        <div class="wide dataTitle">Group</div><div class="dataTitles">x</div><P CLASS='dataTitle'>Hosts</P>
        <table class=data><tr class=dataOdd><td>decoy<td>decoy{states}</table>
        <div title="a > b" class="dataTitle"><b>Service</b> State Breakdowns:</div>
        <table data-class="data"><tr><td><TABLE border=0 CLASS = 'data'><tr><th>Host<th>Service{states}
        <tr class="dataOdd"><td>replaced</td><td>queue &amp; mail</td>{states}
        <TR class='dataEven'><td></td><td><a href="?a=1&amp;b='>'"> caf&eacute;&#33;</a></td>{states}</TR>
        <tr class=dataOdd><td><table><tr><td>gate</td><td>&lt;1&gt;</td></tr></table><td>queue &#38; mail{states}
        <tr class=dataOdd><td title=it's>&lpar;a&rpar; &amp;lt; &nope;<td lang=o'clock>5&percnt;&apos;{states}
        <tr class=dataOdd><td COLSPAN=2>Average<td>all{states}<tr class=dataOdd><td>short<td>row</tr>
        </TABLE></td></tr></table>"""
    untitled_page = '<div class="dataTitle">Service State Breakdowns</div><table class="data"></table>'
    source = write_source(
        tmp_path,
        saved_files=build_saved_file_rows(
            "availability_html", page, untitled_page, "<html>502</html>", None
        ),
    )
    assert collect_sorted_rows(
        extract_availability(spark, source, store=store.root)
    ) == [
        (1, " café!", "", "99.5%", "0.5%", "0%", "0%"),
        (1, "5%'", "(a) &lt; &nope;", "99.5%", "0.5%", "0%", "0%"),
        (1, "queue & mail", "gate<1>", "99.5%", "0.5%", "0%", "0%"),
    ]
    assert collect_sorted_rows(store.read("pages_without_service_table")) == [
        (2,),
        (3,),
        (4,),
    ]


class PageOutlineParser(HTMLParser):
    """Collect a page's titles and the cell text of each row in its data tables."""

    def __init__(self, page: str):
        super().__init__()
        self.titles = []
        self.tables = []
        self.row = []
        self.text = []
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        css_class = dict(attributes).get("class")
        if css_class == "data":
            self.tables.append([])
        elif tag == "tr":
            self.row = []
            if css_class in ("dataOdd", "dataEven"):
                self.tables[-1].append(self.row)
        elif tag in ("td", "th") or css_class == "dataTitle":
            self.text = []
            (self.titles if css_class == "dataTitle" else self.row).append(self.text)

    def handle_data(self, data):
        self.text.append(data)


def test_availability_matches_reference_html_parser(spark):
    source, expected = get_sample_source("sf0.01"), {}
    pages = connect_duckdb(source).sql(
        "SELECT file_id, body FROM saved_files WHERE body LIKE '%Service State Breakdowns%'"
    )
    for file_id, body in pages.fetchall():
        page = PageOutlineParser(body)
        title_index = [
            "Service State Breakdowns" in "".join(text) for text in page.titles
        ].index(True)
        for row in page.tables[title_index - 1]:
            host, service, *states = ("".join(text) for text in row)
            if len(states) == 5:
                expected[file_id, service] = (
                    file_id,
                    service,
                    host,
                    *(state.split(" ")[0] for state in states[:4]),
                )
    assert expected and collect_sorted_rows(
        extract_availability(spark, source)
    ) == sorted(expected.values())


def test_extracts_all_rows_from_large_page(spark, tmp_path):
    rows_html = "".join(
        f"<tr class=dataOdd><td>host<td>service {i}{'<td>1%' * 5}" for i in range(5_000)
    )
    page = f"<b class=dataTitle></b><b class=dataTitle>Service State Breakdowns</b><table class=data>{rows_html}</table>"
    source = write_source(
        tmp_path, saved_files=build_saved_file_rows("availability_html", page)
    )
    assert extract_availability(spark, source).count() == 5_000
