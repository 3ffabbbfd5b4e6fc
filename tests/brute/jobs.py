"""Brute-force reference implementations for jobs that are hard to express in SQL, each named after its job."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import urlsplit

from quillgraph.sources.catalog import ARTICLE_COLUMNS
from tests.brute import graphs, names, pages
from tests.support import read_table_rows

EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


@expected
def profile_header_extract(data):
    aliases = {
        alias.strip(" "): author.strip(" ")
        for _, alias, author in sorted(read_table_rows(data, "author_aliases"))
    }
    return [
        (page_id, name, aliases.get(name, name), position)
        for _, page_id, _, name, position in pages.profiles(data)
    ]


@expected
def article_page_extract(data):
    return [(page_id, *fields) for _, page_id, _, *fields in pages.articles(data)]


@expected
def stream_article_pages(data):
    latest = {
        url: (url, page_id, fetched_at, *fields[:3], fields[-1])
        for fetched_at, page_id, url, *fields in pages.articles(data)
    }
    return latest.values()


@expected
def pages_to_citation_ranking(data):
    def parse_user_id(url):
        return next(
            (
                part[5:]
                for part in urlsplit(url).query.split("&")
                if part.startswith("user=")
            ),
            "",
        )

    display_names = {
        parse_user_id(url): name for _, _, url, name, _ in pages.profiles(data)
    }
    citations = defaultdict(list)
    for url, *_, citation, _ in stream_article_pages(data):
        citations[parse_user_id(url)].append(names.count(citation) or 0)
    totals = {user: sum(counts) for user, counts in citations.items() if user}
    return [
        (
            user,
            display_names.get(user),
            len(citations[user]),
            total,
            _rank(total, totals),
        )
        for user, total in totals.items()
    ]


@expected
def fuzzy_self_pairs_drop(data):
    pairs = [
        row
        for row in read_table_rows(data, "named_pairs", "pair_no", "name1", "name2")
        if None not in row
    ]
    return [
        (*row, score)
        for row in pairs
        if (score := names.similarity(row[1].lower(), row[2].lower())) < 90
    ]


@expected
def fuzzy_staff_match(data):
    return [
        (name, *match, match[0] is None)
        for name, match in names.staff_matches(data).items()
    ]


@expected
def name_variant_clusters(data):
    author_lists = read_table_rows(data, "profile_papers", "author_list")
    mentions = Counter(
        name
        for (author_list,) in author_lists
        for name in names.parse_lowercase_names(author_list)
    )
    adjacency = graphs.neighbors(
        mentions,
        [
            pair
            for pair in combinations(mentions, 2)
            if names.similarity_if_match(*pair)
        ],
    )
    for name, count in mentions.items():
        cluster = graphs.bfs_distances(adjacency, name)
        yield name, count, max(sorted(cluster), key=mentions.get), len(cluster)


@expected
def staff_collaboration_edges(data):
    return names.collaboration_edges(data, "staff")


@expected
def external_collaboration_edges(data):
    return names.collaboration_edges(data, "external")


@expected
def collaboration_graph_build(data):
    edges = [
        (origin, *edge)
        for origin in ("staff", "external")
        for edge in names.collaboration_edges(data, origin)
    ]
    ids = {
        name: index
        for index, name in enumerate(
            sorted({name for edge in edges for name in edge[1:3]})
        )
    }
    titles = defaultdict(
        lambda: "Unkown",
        {name: title for name, title in names.get_staff_titles(data).items() if title},
    )
    return [
        (ids[a], ids[b], a, b, titles[a], titles[b], origin, *counts)
        for origin, a, b, *counts in edges
    ]


@expected
def papers_to_pagerank(data):
    adjacency = graphs.build_adjacency(
        [
            pair
            for authors in names.get_cleaned_author_sets(data)
            for pair in combinations(authors, 2)
        ],
        weighted=False,
    )
    return [
        (name, len(adjacency[name]), rank)
        for name, rank in graphs.pagerank(adjacency, adjacency).items()
    ]


@expected
def pagerank_weighted(data):
    vertices, edges = graphs.authors(data)
    ranks = graphs.pagerank(vertices, graphs.build_adjacency(edges, weighted=True))
    return [(vertex, name, ranks[vertex]) for vertex, (name, _) in vertices.items()]


@expected
def staff_centrality_table(data):
    vertices, edges = graphs.authors(data)
    staff, _ = graphs.scopes(vertices, edges)["internal"]
    adjacency = graphs.neighbors(vertices, edges)
    ranks = graphs.pagerank(vertices, graphs.build_adjacency(edges, weighted=False))
    degrees = {vertex: len(adjacency[vertex]) for vertex in staff}
    triangles = {
        vertex: count
        for vertex, count in graphs.triangles(adjacency).items()
        if vertex in staff
    }
    return [
        (
            v,
            staff[v][0],
            degrees[v],
            triangles[v],
            ranks[v],
            _rank(degrees[v], degrees),
            _rank(triangles[v], triangles),
        )
        for v in staff
    ]


@expected
def k_betweenness(data):
    for scope, (vertices, edges) in graphs.scopes(*graphs.authors(data)).items():
        scores = graphs.compute_betweenness(
            graphs.neighbors(vertices, edges), 200 if scope == "full" else 30
        )
        yield from (
            (scope, vertex, vertices[vertex][0], score)
            for vertex, score in scores.items()
        )


@expected
def betweenness_centrality(data):
    authors, _ = graphs.authors(data)
    ids = {
        name: vertex
        for vertex, (name, _) in sorted(authors.items(), reverse=True)
        if name is not None
    }
    pairs = [
        (ids[a], ids[b])
        for a, b in graphs.filter_induced_edges(
            ids, read_table_rows(data, "named_pairs", "name1", "name2")
        )
    ]
    for scope, (vertices, edges) in graphs.scopes(
        {v: authors[v] for v in ids.values()}, pairs
    ).items():
        scores = graphs.compute_betweenness(graphs.neighbors(vertices, edges))
        yield from (
            (scope, vertices[vertex][0], vertex, score)
            for vertex, score in scores.items()
        )


@expected
def collaboration_islands(data):
    for scope, graph in graphs.scopes(*graphs.authors(data)).items():
        yield from (
            (scope, vertex, *component)
            for vertex, component in graphs.find_connected_components(
                graphs.neighbors(*graph)
            ).items()
        )


@expected
def network_weak_points(data):
    for scope, (vertices, edges) in graphs.scopes(*graphs.authors(data)).items():
        adjacency = graphs.neighbors(vertices, edges)
        yield from (
            (scope, vertex, name, *graphs.measure_vertex_removal(adjacency, vertex))
            for vertex, (name, _) in vertices.items()
        )


@expected
def nearest_staff_distance(data):
    vertices, edges = graphs.authors(data)
    staff, _ = graphs.scopes(vertices, edges)["internal"]
    return [
        (vertex, *path)
        for vertex, path in graphs.nearest(
            graphs.neighbors(vertices, edges), staff
        ).items()
    ]


@expected
def leading_staff_surroundings(data):
    vertices, edges = graphs.authors(data)
    adjacency = graphs.neighbors(vertices, edges)
    staff = sorted(filter(adjacency.get, graphs.scopes(vertices, edges)["internal"][0]))
    for centre in sorted(staff, key=lambda vertex: -len(adjacency[vertex]))[:10]:
        hops = graphs.bfs_distances(adjacency, centre, 2)
        pairs = {
            tuple(sorted((neighbor, next_hop)))
            for neighbor in adjacency[centre]
            for next_hop in adjacency[neighbor]
        }
        yield from ((centre, a, hops[a], b, hops[b]) for a, b in pairs)


@expected
def chosen_person_paths(data, name="Ilvexa Quorrandel", limits=(200, 30)):
    for (scope, (vertices, edges)), limit in zip(
        graphs.scopes(*graphs.authors(data)).items(), limits
    ):
        adjacency = graphs.neighbors(vertices, edges)
        for source in [vertex for vertex in vertices if vertices[vertex][0] == name]:
            for vertex, metrics in graphs.shortest_paths_from(
                adjacency, source, limit
            ).items():
                yield scope, source, vertex, vertices[vertex][0], *metrics


@expected
def keyword_label_propagation(data):
    keywords = dict(read_table_rows(data, "keyword_nodes"))
    edges = graphs.filter_induced_edges(
        keywords, read_table_rows(data, "keyword_links")
    )
    labels = graphs.labels(keywords, [(a, b, 1) for a, b, _ in edges])
    return [(vertex, keyword, labels[vertex]) for vertex, keyword in keywords.items()]


@expected
def keyword_communities_weighted(data):
    keywords = dict(read_table_rows(data, "keyword_nodes"))
    edges = graphs.filter_induced_edges(
        keywords, read_table_rows(data, "keyword_links")
    )
    edges = [
        (a, b, weight)
        for a, b, weight in edges
        if a != b and 0 < (weight or 0) < math.inf
    ]
    labels = graphs.labels(keywords, edges)
    members = defaultdict(list)
    internal_weight = defaultdict(float)
    weighted_degree = Counter()
    for vertex in sorted(keywords):
        members[labels[vertex]].append(vertex)
    for a, b, weight in edges:
        weighted_degree.update({a: weight, b: weight})
        internal_weight[labels[a]] += weight * (labels[a] == labels[b])
    for community, group in members.items():
        top_vertex = max(group, key=weighted_degree.__getitem__)
        yield community, len(group), internal_weight[community], top_vertex, keywords[
            top_vertex
        ]


@expected
def keyword_graph_build(data):
    keyword_sets = _extract_keyword_sets(data)
    ids = {
        keyword: index
        for index, keyword in enumerate(sorted(set().union(*keyword_sets)))
    }
    cooccurrences = Counter(
        pair for keywords in keyword_sets for pair in combinations(keywords, 2)
    )
    return [(a, b, ids[a], ids[b], count) for (a, b), count in cooccurrences.items()]


@expected
def repository_topic_communities(data):
    paper_counts = Counter(
        keyword for keywords in _extract_keyword_sets(data) for keyword in keywords
    )
    labels = graphs.labels(
        paper_counts, [(a, b, 1) for a, b, *_ in keyword_graph_build(data)]
    )
    sizes = Counter(labels.values())
    return [
        (keyword, count, labels[keyword], sizes[labels[keyword]])
        for keyword, count in paper_counts.items()
    ]


@expected
def article_rules_apply(data, rules=None):
    """Yield per-rule statistics. Each rule is a tuple of column, reject flag, and reject predicate or repair function."""
    aliases = {
        alias.strip(" "): author.strip(" ")
        for _, alias, author in sorted(read_table_rows(data, "author_aliases"))
    }
    rules = rules or [
        ("profile_author", False, lambda owner: aliases.get(owner, owner)),
        (
            "profile_author",
            False,
            lambda owner: (
                "Ilvexa Quorrandel" if "Ilvexa Quorrandel" in owner else owner
            ),
        ),
        ("profile_author", True, lambda owner: "…" in owner),
        ("pub_date", True, lambda year: year in ("85", "1963", "1976", "1978", "2022")),
        ("citation", True, lambda count: "â€" in count),
        (
            "publisher",
            True,
            lambda publisher: publisher in ("Brinitic Éditions", "Thilenal Publishing"),
        ),
    ]
    rows = [
        dict(zip(ARTICLE_COLUMNS, row))
        for row in read_table_rows(data, "scraped_articles")
    ]
    for rule_number, (column, is_reject_rule, rule) in enumerate(rules, start=1):
        if is_reject_rule:
            before, rows = rows, [
                row for row in rows if row[column] is not None and not rule(row[column])
            ]
        else:
            before, rows = rows, [
                row if row[column] is None else {**row, column: rule(row[column])}
                for row in rows
            ]
        repaired_count = (
            0 if is_reject_rule else sum(old != new for old, new in zip(before, rows))
        )
        owners = {row["profile_author"] for row in rows} - {None}
        citations = sum(names.count(row["citation"]) or 0 for row in rows)
        yield rule_number, repaired_count, len(before) - len(rows), len(rows), len(
            owners
        ), citations


@expected
def publication_catalogue_build(data):
    sources = {
        "profile_papers": ("author_list", "pub_year", "citation_count"),
        "scraped_articles": ("authors", "pub_date", "citation"),
        "repository_records": ("full_names", "pub_year"),
        "harvested_records": ("full_names", "pub_year"),
    }
    works_by_title = defaultdict(list)
    for table, columns in sources.items():
        for title, author_list, year, *citations in read_table_rows(
            data, table, "title", *columns
        ):
            if title_key := (title or "").lower().lstrip(" ").rstrip(" ."):
                authors, rows = set(
                    names.parse_lowercase_names(
                        None if author_list == "Unknown" else author_list
                    )
                ), [(table, year, *citations)]
                for duplicate in [
                    work
                    for work in works_by_title[title_key]
                    if work[0] & authors or work[0] == authors
                ]:
                    works_by_title[title_key].remove(duplicate)
                    authors, rows = authors | duplicate[0], rows + duplicate[1]
                works_by_title[title_key].append((authors, rows))
    for title_key, works in works_by_title.items():
        for authors, rows in works:
            years = [
                int(row[1]) for row in rows if re.fullmatch("[0-9]{4}", row[1] or "")
            ]
            citation_counts = {
                names.count(text) for row in rows for text in row[2:]
            } - {None}
            stats = (
                len(authors),
                min(years, default=None),
                max(citation_counts, default=None),
            )
            yield title_key, min(authors, default=""), *stats, *[
                sum(row[0] == source for row in rows) for source in sources
            ]


@expected
def unit_collaboration_report(data):
    clean_name = names.cleaner(data)
    record_ids = defaultdict(lambda: defaultdict(set))
    for name, id_code, faculties in read_table_rows(
        data, "repository_records", "research_name", "id_code", "faculties"
    ):
        if None not in (name, id_code, faculties):
            for unit_path in {part.strip(" ") for part in faculties.split(". ")} - {
                "",
                "UNSPECIFIED",
            }:
                record_ids[clean_name(name)][unit_path].add(id_code)
    units = {
        member: max(
            sorted(record_ids[member].items()),
            key=lambda item: len(item[1]),
            default=["(none)"],
        )[0]
        for member in names.get_staff_titles(data)
    }
    pairs = [
        edge[:2]
        for edge in graphs.filter_induced_edges(
            units, names.collaboration_edges(data, "staff")
        )
    ]
    for unit, size in Counter(units.values()).items():
        internal_pairs = [
            pair for pair in pairs if units[pair[0]] == units[pair[1]] == unit
        ]
        cross_unit_counts = Counter(
            units[b]
            for pair in pairs
            for a, b in (pair, pair[::-1])
            if units[a] == unit != units[b]
        )
        density = len(internal_pairs) / math.comb(size, 2) if size > 1 else None
        top_partner = max(
            sorted(cross_unit_counts), key=cross_unit_counts.get, default=None
        )
        yield unit, size, len(internal_pairs), cross_unit_counts.total(), size - len(
            set().union(*internal_pairs)
        ), density, top_partner


def _extract_keyword_sets(data):
    raw_keywords = [
        text
        for _, text in set(
            read_table_rows(data, "repository_records", "title", "keywords")
        )
    ]
    normalized = [
        re.sub(r"\s+", " ", text, flags=re.ASCII).lower()
        for text in raw_keywords
        if text not in (None, "None")
    ]
    return [
        sorted({keyword.strip(" ") for keyword in text.split(";")} - {""})
        for text in normalized
    ]


def _rank(value, values):
    return 1 + sum(other > value for other in values.values())
