"""Small test tables sampled from pools of edge-case values.

All data is synthetic, including the identifiers and the mis-encoded publisher names.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

NAMES = [
    "Ada Brook",
    " ada brook ",
    "ADA BROOK",
    "Ada Brooks",
    "Adah Brook",
    "A. Brook",
    "Ada  Brook",
    "Ben O'Dale",
    "ben o’dale",
    "Cy McTarv",
    "cy MCTARV",
    "Cy Mc",
    "Mcdee",
    "Mcdee Fox",
    "j.k. lo-vane",
    "Zoë Ångström",
    "Zoël Angstrom",
    "Ира Волк",
    "ира волк",
    "Eve\tHill",
    "Li",
    "Lian Li",
    "Gus 𝒜rt",
    "Flo (Jr.) Kay",
    "Hal, Jr",
    "Ivo,Pine",
    "Maximiliana Featherstonehaugh",
    "Maximiliane Fetherstonhaugh",
    "Una Reed",
    "Vic Stone",
    "Wil Marsh",
    "Yan Moss",
    "",
    " ",
]
TITLES = [
    "On graphs",
    " on GRAPHS ",
    "On graphs.",
    "On graphs . .",
    "On  graphs",
    "Editorial",
    "editorial",
    "Étude",
    'Say "hi", then\nleave',
    "A rather long study of rivers and their banks",
    "A rather long study of rivers and thier banks.",
    "...",
    "",
    "  ",
    None,
]
COUNTS = [
    "0",
    "3",
    "007",
    "12",
    "12*",
    "1,204",
    "-1",
    " 3",
    "3.0",
    "4\n",
    "999999999",
    "1234567890",
    "٣",
    "",
    "Unknown",
    None,
]
YEARS = [
    "2012",
    "2015",
    "2017",
    "2019",
    "2021",
    "0007",
    "85",
    "1963",
    "2022",
    "2020\n",
    "Unknown",
    None,
]
KEYWORDS = [
    "graphs; Trees",
    "GRAPHS;trees;graphs",
    " graphs \n;\trivers; deep\r\n water",
    "a, b; trees",
    "deep water; rivers",
    "lone",
    ";",
    "None",
    "none",
    " None",
    "",
    None,
]
PATHS = [
    "A > B",
    "A > B > C. A > D. ",
    "A",
    " E > B.  UNSPECIFIED. ",
    "A.B > C",
    "UNSPECIFIED",
    "",
    None,
]
JOB_TITLES = [
    "Professor",
    "Lecturer",
    "Unkown",
    "Unkown",
    "Unknown",
    " Unkown",
    "(none)",
    None,
]
ORIGINS = ["staff", "external"]
ORCID_CELLS = [
    "Brook, Ada, ORCID: 9000-0000-0000-001X, O'Dale, Ben, ORCID: 9000-0000-0000-0028",
    "Brook, A., ORCID: 9000-0000-0000-001X, and others",
    ", ORCID: 9000-0000-0000-0036,  Reed,\nUna , ORCID: 9000-0000-0000-0044",
    "Moss, Yan, ORCID: 9000-0000, Marsh, Wil, ORCID: 9000-0000-0000-0052",
    "",
    None,
]
STYLE_AND_SCRIPT_HTML = "<style>#gsc_prf_in{}#gsc_oci_title{}</style><script>x='<div id=\"gsc_prf_in\">no</div>';1<2</script>"
START_TIME = datetime(2021, 8, 30, 23, 30, tzinfo=timezone.utc)


def make_article_row_html(heading: str, value: str) -> str:
    cells = f'<div class="gsc_oci_field">{heading}</div><div class="gsc_oci_value">{value}</div>'
    return f'<div class="gs_scl">{cells}</div>'


HTML_BODIES = [
    '<div id="gsc_prf_in">A.\n Brook </div><div class="gsc_prf_il">Head, <a href="/x?a=1&amp;b">R&amp;D</a></div>',
    "<span title='a > b' id='gsc_prf_in'>Ben <span>O&#x27;Dale</span>, PhD</span><p class='x gsc_prf_il y'> </p>",
    '<DIV ID=gsc_prf_in></DIV><div class="gsc_prf_ils">not this</div><div data-class="gsc_prf_il">nor this</div>',
    '<div id="gsc_prf_inner">no</div><!-- <div id="gsc_prf_in">hidden</div> --><p data-id="gsc_oci_title">no</p>',
    '<div id="gsc_oci_title">[PDF] '
    + '<a href="u" class="gsc_oci_title_link">On <i>x</i> &lt;b&gt; &zcaron;&nbsp;</a></div>'
    + make_article_row_html("Authors", "Ada Brook,\r\n <div>Li</div> Jr")
    + make_article_row_html("Authors", "Second")
    + make_article_row_html(
        " Total&#32;citations ",
        '<div><a href="/c">Cited by 12</a></div> <span>2019</span>',
    )
    + make_article_row_html("Publication date", "2019/3/5")
    + make_article_row_html("journal", "Wrong case")
    + make_article_row_html("Publisher", ""),
    '<div id="gsc_oci_title">1 < 2 &amp;amp; more</div>'
    + make_article_row_html("Total citations", "Cited by")
    + make_article_row_html("Publication date", "85")
    + make_article_row_html("<b>Conference</b>", "Meeting &#8230;"),
    '<div id="gsc_oci_title"></div>'
    + make_article_row_html("Total citations", "Cited by 1,204 2020"),
    "<p>Come back later</p>",
]


def build(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_author_list() -> str | None:
        return (
            ", ".join(rng.choices(NAMES, k=rng.randint(1, 6)))
            if rng.random() > 0.05
            else None
        )

    def make_timestamp() -> datetime:
        return START_TIME + timedelta(hours=rng.randrange(4), days=pick([0, 1, 30, 33]))

    def make_listing() -> tuple:
        scraped_at = make_timestamp()
        loaded_on: date = scraped_at.date() + timedelta(days=pick([0, 2, 3, 28]))
        owner = pick(owners)
        paper = (
            pick(TITLES),
            make_author_list(),
            pick(["V 1", "W", "", None]),
            pick(COUNTS),
            pick(YEARS),
        )
        return owner, *paper, scraped_at, loaded_on

    def make_article() -> tuple:
        publisher = pick(
            ["Press", "Press", "Press", "Ã‰ditions", "Itâ€™s", "Unknown", None]
        )
        owner = pick([pick(owners), pick(owners), make_author_list()])
        paper = pick(TITLES), make_author_list(), pick(COUNTS), pick(["Unknown", " "])
        return *paper, publisher, pick(["J", None]), pick(YEARS), owner

    def make_record() -> dict:
        return {
            "research_name": pick([*owners, None]),
            "title": pick(TITLES),
            "pub_year": pick(YEARS),
            "full_names": make_author_list(),
            "authors_with_orcid": pick(ORCID_CELLS),
            "keywords": pick(KEYWORDS),
            "subjects": pick(PATHS),
            "faculties": pick(PATHS),
            "id_code": pick(["1", "2", "3", "4", "5", "6", None]),
        }

    def make_page(page_id: int) -> tuple:
        query = pick(
            [
                "user=a",
                "hl=en&user=b%20c&user=a",
                "user=d#x",
                "user=&user=a",
                "xuser=e",
                "hl=en#?user=f",
            ]
        )
        html = f"<html><head>{STYLE_AND_SCRIPT_HTML}</head><body>{pick(HTML_BODIES)}</body></html>"
        return (
            page_id,
            f"https://site.example/{pick('pq')}?{query}",
            make_timestamp(),
            pick([html] * 6 + [html[:-9], None]),
        )

    def make_edge() -> tuple[int, int]:
        return pick([*ids[:22], ids[0], ids[0], 999]), pick([*ids[:22], ids[1], ids[1]])

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def with_near_duplicate(listings: list) -> list:
        *fields, scraped_at, loaded_on = listings[0]
        return [*listings, (*fields, scraped_at + timedelta(microseconds=1), loaded_on)]

    owners = [*NAMES[:4], "Ben O'Dale", "Cy McTarv", "Ира Волк", "Li", "Una Reed", " "]
    staff = [
        *owners[:2],
        *owners[4:8],
        "cy MCTARV",
        "A. Brook",
        "Hal, Jr",
        "Brook,",
        ",",
        NAMES[26],
        "New Comer",
        "",
    ]
    aliases = [
        ("A. Brook", "Ada Brooks"),
        (" A. Brook ", " Ada Brook "),
        ("Adah Brook", "A. Brook"),
        ("Li", "Li"),
        ("Vic Stone", "vic mcstone"),
        ("wil marsh", "Yan Moss"),
        ("Yan Moss", " "),
        ("Lian Li", "Li"),
        ("Una Reed", "ada brook"),
    ]
    ids = [2**40, -5, 0, *range(3, 60, 2)]
    path_edges = list(zip(ids[22:29], ids[23:30]))
    counts = [0, 0, 1, 2, 7, -1, None]
    return {
        "staff": [
            (index, name, None, None, None, pick(JOB_TITLES))
            for index, name in enumerate(staff)
        ],
        "author_aliases": [(index, *entry) for index, entry in enumerate(aliases)],
        "profile_papers": with_near_duplicate(
            with_duplicates([make_listing() for _ in range(160)])
        ),
        "scraped_articles": with_duplicates([make_article() for _ in range(200)]),
        "repository_records": with_duplicates([make_record() for _ in range(60)]),
        "stored_pages": [make_page(page_id) for page_id in range(80)],
        "named_pairs": [
            (
                index,
                pick(ORIGINS),
                pick([*NAMES[:14], None]),
                pick([*NAMES, None]),
                pick(COUNTS),
                pick(COUNTS),
            )
            for index in range(120)
        ],
        "author_nodes": [
            (vertex, pick([*NAMES, *TITLES[8:9], None]), pick(JOB_TITLES))
            for vertex in ids
        ],
        "collaborations": with_duplicates(
            [
                (*edge, pick(counts), pick(counts))
                for edge in [*path_edges, *(make_edge() for _ in range(90))]
            ]
        ),
        "keyword_nodes": [(vertex, pick(KEYWORDS)) for vertex in ids],
        "keyword_links": with_duplicates(
            [
                (
                    *edge,
                    pick(
                        [
                            1.0,
                            1.0,
                            2.5,
                            4.0,
                            0.0,
                            -1.0,
                            float("nan"),
                            float("inf"),
                            None,
                        ]
                    ),
                )
                for edge in [*path_edges[::2], *(make_edge() for _ in range(45))]
            ]
        ),
    }
