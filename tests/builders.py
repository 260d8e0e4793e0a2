"""Builders for test rows and pages. All films, people and sites are fictional."""

from datetime import datetime
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.schemas import TABLES

FETCHED_AT = datetime(2022, 10, 10)
_id_counter = count(1)


def doc(
    release_id: str = "rl1",
    year: int = 2022,
    week: int = 1,
    cumul: int = 100,
    **columns,
) -> dict:
    """Build a stored document. IDs increase with each call."""
    return {
        "doc_id": next(_id_counter),
        "release_id": release_id,
        "year": year,
        "week": week,
        "week_year": f"{week} - {year}",
        "rank": 1,
        "takings": 10,
        "takings_cumul": cumul,
        "n_weeks": 1,
    } | columns


def actor(actor_id: str | None, name: str | None = "Someone", **fields) -> dict:
    return {"actor_id": actor_id, "name": name} | fields


def director(director_id: str | None = "pn9", name: str | None = "Dee") -> dict:
    return {"director_id": director_id, "name": name}


def chart_item(
    release_id: str = "rl1", year: str = "2022", week: str = "41", **columns
) -> dict:
    """Build a raw chart item with valid defaults, overridden by ``columns``."""
    return {
        "item_id": next(_id_counter),
        "fetched_at": FETCHED_AT,
        "release_id": release_id,
        "year": year,
        "week": week,
        "rank": "1",
        "title": "Charted",
        "takings": "$10",
        "takings_cumul": "$100",
        "n_weeks": "1",
    } | columns


def release_item(release_id: str = "rl1", **columns) -> dict:
    """Build a raw release item with valid defaults, overridden by ``columns``."""
    return {
        "item_id": next(_id_counter),
        "fetched_at": FETCHED_AT,
        "release_id": release_id,
        "title": "Described",
        "total_domestic": "$500",
        "total_world": "$900",
        "director": director(),
        "full_cast": [],
        "main_cast": [],
    } | columns


def report(shown_at: datetime | None, takings: int | None = 10, **columns) -> dict:
    defaults = {
        "report_id": next(_id_counter),
        "release_id": "rl1",
        "cinema_id": 1,
        "received_at": shown_at or FETCHED_AT,
    }
    return defaults | {"shown_at": shown_at, "takings": takings} | columns


def view(
    kind: str | None,
    page_key: str | None,
    name: str | None = None,
    visit_id: int | None = 1,
) -> dict:
    metadata = {
        "view_id": next(_id_counter),
        "visit_id": visit_id,
        "viewed_at": FETCHED_AT,
    }
    return metadata | {"kind": kind, "page_key": page_key, "name": name}


def backup_file(
    backup_id: int, announced_count: str | None, local_count: str | None = None
) -> dict:
    counts = {"announced_count": announced_count, "local_count": local_count}
    return {"backup_id": backup_id, "published_at": FETCHED_AT} | counts


def backup_line(backup_id: int, line: str | None) -> dict:
    return {"line_id": next(_id_counter), "backup_id": backup_id, "line": line}


def page(url: str, html: str | None) -> dict:
    return {
        "page_id": next(_id_counter),
        "url": url,
        "fetched_at": FETCHED_AT,
        "html": html,
    }


def index_page(*week_labels: str) -> dict:
    """Build an index page that links to the given weeks, such as ``2022W41``."""
    row_template = (
        '<tr><td class="left interval"><a href="/weekend/{}/">dates</a></td></tr>'
    )
    html = f"<h1>For 2022</h1><table>{''.join(map(row_template.format, week_labels))}</table>"
    return page("https://charts.example/weekend/by-year/2022/", html)


def chart_row(
    release_id: str, takings: str = "$10", title: str = "Charted", note: str = ""
) -> str:
    title_cell = f'<a href="/release/{release_id}/?ref=chart">{escape(title)}</a>'
    if note:
        title_cell += f"<br><span>{note}</span>"
    cells = [
        "1",
        "-",
        title_cell,
        takings,
        "-",
        "20",
        "+2",
        "$1",
        "$100",
        "3",
        "-",
        "false",
    ]
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def chart_page(week_label: str, *rows: str, sheet: int | str = 1) -> dict:
    html = f"<h1>Weekend {week_label[-2:]}</h1><table><tr><th>Rank</th></tr>{''.join(rows)}</table>"
    return page(f"https://charts.example/weekend/{week_label}/?sheet={sheet}", html)


def failed_fetch(original_page: dict) -> dict:
    return page(original_page["url"], None)


def release_page(release_id: str, title_id: str, domestic: str = "$500") -> dict:
    amounts = (domestic, "$400", "$900")
    amounts_html = "".join(
        f'<div><span class="money">{amount}</span></div>' for amount in amounts
    )
    return page(
        f"https://charts.example/release/{release_id}/weekend/",
        f'<div class="title-box"><a href="https://films.example/title/{title_id}/">Cast</a></div>'
        f'<div class="performance"><h2>Grosses</h2>{amounts_html}</div>'
        '<div class="fact"><span>Genres</span><span>Drama\n  Film Noir</span></div>'
        '<div class="fact"><span>Running Time</span><span>2 hr</span></div>',
    )


def title_page(
    title_id: str,
    title: str = "Described",
    linked_data: str = '{"description": "Plot"}',
) -> dict:
    return page(
        f"https://films.example/title/{title_id}/?ref=search",
        f'<meta name="description" content="Teaser"><script type="application/ld+json">{linked_data}</script>'
        f'<h1>{escape(title)}</h1><span class="score">7.5</span>'
        '<div class="lead"><div></div><a href="/name/pn1?ref=cast">Ann</a></div>',
    )


def credits_page(title_id: str) -> dict:
    return page(
        f"https://films.example/title/{title_id}/fullcredits",
        '<h4 id="director">Director</h4>\n<table><tr><td><a href="/name/pn9/"> Dee\n</a></td></tr></table>'
        '<table class="cast-list"><tr><td>In order of credits</td></tr>'
        '<tr><td class="photo"><a href="/name/pn1/"><img data-late="p._V1_x.jpg"></a></td>'
        '<td><a> Ann\n</a></td><td class="character"><a>Hero</a></td></tr></table>',
    )


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def create_df(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Missing columns are null."""
    return spark.createDataFrame(create_arrow_table(name, list(rows)), TABLES[name])


def create_docs_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, "week_docs", *rows)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, *rows: dict) -> Path:
    """Append a Parquet file to a table used as a streaming source."""
    path = folder / f"{name}.parquet" / f"part-{next(_id_counter)}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, list(rows)), path)
    return path


def count_rows_written(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [value for (value,) in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_scanned(rows: DataFrame) -> int:
    """Execute a non-adaptive plan and count the rows that its scans read after row group pruning."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )
