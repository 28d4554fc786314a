"""Generate a small synthetic test dataset that is far dirtier than real data.

Values are sampled from short lists, so nulls, ties, duplicates and near-duplicates are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from sitewarden.schemas import DATASET_SCHEMAS, TABLE_SCHEMAS
from tests.support import write_table, build_zip

DAYS = [
    *(date(2014, 1, day) for day in (1, 2)),
    *(date(2019, 1, day) for day in (1, 2, 2, 3)),
    date(2019, 3, 31),
    date(2019, 6, 1),
    date(2019, 9, 1),
    date(2020, 2, 29),
]
LOADS = [
    datetime(2019, 1, 2),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 6, 1),
    datetime(2019, 6, 30, 23, 59, 59, 999999),
    datetime(2019, 7, 1),
    datetime(2019, 7, 1, 0, 0, 1),
    datetime(2019, 10, 1),
    datetime(2019, 11, 1),
    datetime(2020, 2, 1),
]
CODES = [
    *[
        "19100147 C04 II B 1",
        "19100147 C04 II",
        "19100147 C04",
        "19100147 C",
        "19100147",
    ],
    *[
        "19101200 B10",
        "19100012 B01",
        "19100147 C ",
        "19100147 C 04",
        "19100147 C00",
        "19100147 ",
    ],
    *[
        "19100147 c04",
        "19100147  C04",
        "191001470",
        "19100000",
        "19100147 C A B C 7",
        "1910.1470",
    ],
    *[
        "OAR 437-001-0760(1)(a)",
        "OAR  437-001-0760 (1",
        "OAR 19101200 B10",
        "oar 437-001",
        "OAR ",
    ],
    *[
        "5A0001",
        "5A0001",
        "(a)",
        "",
        "19100147 C\n04",
        "19100147 C(4) IV",
        "19100147 (c) 4",
    ],
]
RULES = [
    *[
        "1910.147",
        "1910.147(c)",
        "1910.147(c)(4)(ii)",
        "1910.147(c)(4) ",
        "1910.12",
        "1910.1200",
    ],
    *["1910.12(b)(1)", "1910.1200(b)(10)", "437-001-0760", "1910.147(c)(0)", ""],
]
TEXTS = [
    *[
        "No guardrail.",
        "GUARDRAIL, harness & guardrails",
        " skylight\topen ",
        "",
        " ",
        "#1, left",
    ],
    *[
        'said "no"',
        "a\r\nb\rc\n\nd",
        "back\\slash\\",
        '\\"',
        "Éclair 𝒳",
        "ｚ",
        "null",
        '""',
    ],
]
STREETS = [
    *[
        "1 Oak St",
        "1 Oak St",
        "1  oak st",
        " 1 Oak St",
        "1 Oak Sq",
        "1 Oka St",
        "1 Oäk Sét",
    ],
    *[
        "12 Oak St",
        "2 Elm St\nRear",
        "Oak St",
        "",
        " ",
        *(f"{n} Fir Rd" for n in range(3, 25)),
    ],
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0", "0.01", "999.99", "1000", "2500.5", "9999999.99")
]

VALUES = {
    "activity_nr": [*range(1, 200), *[7] * 100],
    "rel_insp_nr": [*range(1, 200), *[7] * 20],
    "summary_nr": range(1, 25),
    "citation_id": ["01001", "01001", "1001", "01002A", "01002a", ""],
    "estab_name": [
        *["Acme, Inc.", "ACME INC", "Café 9", "CAFÉ-9", "--", ""],
        *(f"Firm {number}" for number in range(150)),
    ],
    "mail_address": [
        "acme inc",
        "-",
        "",
        *(f"PO Box {number}" for number in range(150)),
    ],
    "site_address": STREETS,
    "site_city": [*["Bend"] * 12, "BEND", ""],
    "site_state": [*["OR"] * 16, "or", "OR ", "WA", ""],
    "site_zip": [*["02063", "2063", "2063.0"] * 5, "02063-1234", ".0", "", "97701"],
    "naics_code": ["238160", "236220", "3", ""],
    "insp_type": "ABH",
    "viol_type": "SSO",
    "hist_event": "ZIF",
    "fatality": ["X", "x", ""],
    "standard": CODES,
    "standard_paragraph": RULES,
    "line_nr": [-1, 0, 1, 1, 2, 2, 3, 10],
    "load_dt": LOADS,
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": [1, 1, 2, 3],
    "date": DAYS,
    "decimal(12,2)": AMOUNTS,
}
SIZES = {"inspection": 400, "violation": 900, "standards": 25, "state_standards": 12}
MALFORMED_FIELDS = [
    *[
        "1.0",
        " 1",
        "+1",
        "2147483648",
        "9223372036854775808",
        "1.005",
        "10000000000",
        "1e3",
        "٣",
    ],
    *[
        "2019-02-29",
        "2019-1-1",
        "0000-01-01",
        "2019-01-01T00:00:00",
        "2019-01-01 24:00:00",
        "-0",
    ],
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name in [*DATASET_SCHEMAS, "standards", "state_standards"]:
        write_table(folder, name, _generate_records(rng, name, SIZES.get(name, 250)))
    write_table(folder, "gazetteer", _generate_gazetteer(rng))
    write_table(folder, "landed_archives", _generate_archives(rng))
    write_table(folder, "rule_pages", _generate_fetches(rng))


def _generate_record(rng, table_name):
    def generate_value(column):
        if column.name != "load_dt" and rng.random() < 0.06:
            return None
        data_type = column.dataType.simpleString()
        return rng.choice(VALUES.get(column.name) or VALUES_BY_TYPE[data_type])

    return {column.name: generate_value(column) for column in TABLE_SCHEMAS[table_name]}


def _generate_records(rng, table_name, num_rows):
    rows = [_generate_record(rng, table_name) for _ in range(num_rows)]
    if table_name in ("inspection", "accident"):
        key = TABLE_SCHEMAS[table_name].names[0]
        rows = list(
            {(row[key], row["load_dt"]): row for row in rows if row[key]}.values()
        )
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_gazetteer(rng):
    for street in 2 * [
        street for street in STREETS if "Fir" in street or street.endswith("k St")
    ]:
        yield {
            "address": rng.choice([str.upper, str])(f"{street},Bend,OR,02063"),
            "lon": rng.choice([None, *[-121 + rng.randrange(-150, 150) / 1e4] * 15]),
            "lat": 44 + rng.randrange(-80, 80) / 1e4,
        }
    yield {"address": "2 ELM ST\tREAR,BEND,OR,02063 ", "lon": 1e-7, "lat": -0.5}
    yield {"address": "Bend,OR,02063", "lon": -121.0, "lat": 44.0}
    yield {"address": None, "lon": 1.0, "lat": 1.0}


def _generate_member(rng, dataset):
    header = list(DATASET_SCHEMAS[dataset].names)
    if rng.random() < 0.4:
        header = rng.sample([*header, "note", "Note"], len(header) + 1)
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 12, 12, 25])):
        row = _generate_record(rng, dataset)
        delay = timedelta(seconds=rng.randrange(9999))
        row["load_dt"] = row["load_dt"].replace(microsecond=0) + delay
        fields = [row.get(name, rng.choice(TEXTS)) for name in header]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        missing_field = [fields[1:]]
        extra_field = [[*fields, ""]]
        after_blank_line = [[], fields]
        writer.writerows(
            rng.choice([[fields]] * 8 + [missing_field, extra_field, after_blank_line])
        )
    return rng.choice(["", "\ufeff"]) + rng.choice([str, str.rstrip])(buffer.getvalue())


def _generate_archives(rng):
    yield {"file_path": "in/empty/readme.txt", "file_bytes": b""}
    for folder in ("", "in/a b=c/", "in/d/"):
        for dataset in DATASET_SCHEMAS:
            shards = [""] if dataset.startswith("accident") else ["2", "03", "10", "11"]
            for day in rng.sample(["20200228", "20200229", "20200230", "20200301"], 3):
                members = {
                    f"enf_{dataset}{shard}.csv": _generate_member(rng, dataset)
                    for shard in shards
                }
                content = build_zip({**members, f"old/enf_{dataset}12.csv": "x"})
                yield {
                    "file_path": f"{folder}enf_{dataset}_{day}.csv.zip",
                    "landed_at": rng.choice(LOADS),
                    "file_bytes": rng.choice(
                        [*[content] * 12, content[:-30], b"", build_zip({})]
                    ),
                }


PHRASES = [
    *[
        "Lock <b>out</b> &amp;amp; tag",
        " a\n\tb  c ",
        "&nbsp;x&#160;",
        "&#x1F600;&eacute;&bogus;",
    ],
    *[
        "1 < 2 &gt; 0",
        "<p>open",
        '<img alt="a>b</div>">',
        "<!-- </div> -->z",
        "",
        "R&D &#150;",
    ],
    *[
        "<script>x='<div class=\"field--item\">'</script>y",
        "<STYLE>p{}</STYLE>",
        "<i>q</i><br/>r",
    ],
]


def _block(rng, depth=0):
    paragraph_id = rng.choice(
        ["1910.1(a)", "1910.1(b)", "1910.147(c)", "1910.12", "A &amp; B", ""]
    )
    number_html = rng.choice(
        [
            f'<span class="x"></span><SPAN data-id="no" ID=\'{paragraph_id}\'></span>',
            "<div class='p paragraph--type--regulations-standard-number'>\n\t"
            f'<a title="href=1" href="/laws-regs/interlinking/standards/{paragraph_id}">n</a></div>',
            '<div class="paragraph--type--regulations-standard-number">see '
            '<a href="/laws-regs/interlinking/standards/9">n</a></div>',
            "",
        ]
    )
    phrase = rng.choice(PHRASES)
    body_html = rng.choice(
        [
            *[f"<DIV class=standard-paragraph-body-p>{phrase}<div>in</div>after</DIV>"]
            * 2,
            f'<p class="a standard-paragraph-body-p">{phrase}',
            f"<strong><em>{phrase}</em></strong><div class='standard-paragraph-body-p'>x</div>",
            "<strong><em>a</em> and <em>b</em></strong>",
        ]
    )
    nested_html = _block(rng, depth + 1) if rng.random() < 0.4 and depth < 4 else ""
    classes = rng.choice(
        ["field--item", "field--item", "odd\tfield--item", "field--items"]
    )
    return f'<div id="b" class="{classes}">{number_html}{body_html}{nested_html}</div >'


def _generate_rule_page(rng):
    items = "".join(
        f"<li><strong>Label:</strong>{rng.choice(PHRASES)}</li>"
        for _ in range(rng.choice([5, 6, 6, 6, 7]))
    )
    classes = rng.choice([*["bulleted-list-header node-header"] * 8, "node-header"])
    blocks = "".join(_block(rng) for _ in range(rng.randrange(5)))
    return f"<!DOCTYPE html><ul class='{classes}'>{items}</ul>{blocks}"


def _generate_division_page(rng):
    def generate_row():
        rule_number = rng.choice(
            ["437-001-0760", "\n\t437-2", " 437-3", "<a>437-4</a>", "1910.1", ""]
        )
        cell_template = rng.choice(
            ["<td>{}</td>"] * 4 + ['<td id="w">{}</td>', "<td></td><td>{}</td>"]
        )
        start_tag = rng.choice(["<tr>", "<TR >", "<tr>", "<tr class=odd>"])
        return f"{start_tag}<td>{rule_number}</td>{cell_template.format(rng.choice(PHRASES))}</tr>"

    def generate_section():
        classes = rng.choice(["anchor rule-section"] * 4 + ["anchor rule-section x"])
        title = rng.choice(
            ['<h4 class="text-green">Duties <BR>new</h4>', "<h4>Other</h4>"]
        )
        title = rng.choice([title, title, "<h4 class='text-green'>No break</h4>"])
        table_html = f"<div><table>{generate_row()}{generate_row()}</table></div>"
        return f'<div class="{classes}">{title}{table_html}{generate_row()}</div>'

    headings = rng.choice(["", "<h2>One <em>&amp;</em></h2><h2>Two</h2>"])
    return headings + generate_section() + generate_row() + generate_section()


def _generate_links(rng, count):
    def generate_link():
        page = f"1910.{rng.randrange(1, 24)}"
        page += rng.choice([*[""] * 8, "#a", "AppA", "?a&amp;b"])
        prefix = rng.choice(
            ["/rules/1910/", " //example.org/rules/1910/", "./", "x/../1910/"]
        )
        return f'<A HREF="{prefix}{page}">link</a><!-- <a href="/no"> -->'

    return (
        "".join(generate_link() for _ in range(count))
        + "<a name=top></a><a href>here</a>"
    )


def _generate_fetches(rng):
    root_url = "https://example.org/rules"
    listings = ["1910", "1910?page=2", "1926", "1903"]
    pages = {
        root_url: lambda: "".join(
            f"<a href=rules/{name}#top>list</a>" for name in listings
        )
    }
    pages |= {
        f"{root_url}/{name}": lambda: _generate_links(rng, 14)
        for name in listings
        if name != "1926"
    }
    for name in [*map(str, range(1, 21)), "1AppA"]:
        pages[f"{root_url}/1910/1910.{name}"] = lambda: _generate_rule_page(
            rng
        ) + _generate_links(rng, 2)
    for name in ("1.aspx", "1.aspx?page=2", "2.aspx", "6.aspx", "7.aspx", "1.aspx.bak"):
        pages[f"https://state.example.org/rules/division-{name}"] = (
            lambda: _generate_division_page(rng)
        )
    for url, render in pages.items():
        for fetched_at in rng.sample(LOADS, rng.randrange(1, 5)):
            html = (
                render() if url == root_url else rng.choice([*[render()] * 8, None, ""])
            )
            yield from [
                {"url": url, "html": html, "fetched_at": fetched_at}
            ] * rng.choice([1, 1, 2])
