"""Tests for loading folders of export files."""

from __future__ import annotations

import csv
import io
import random
import uuid

import pytest

from quillgraph.jobs import exports
from quillgraph.jobs.study import edge_files_weighted_study
from quillgraph.operators.records import parse_csv_records
from quillgraph.plans.sizing import applied
from quillgraph.sources import folders, pieces
from quillgraph.sources.catalog import Inputs
from quillgraph.sources.store import Outputs
from quillgraph.streaming.crawl import stream_profile_files
from tests.brute import exports as brute
from tests.brute import graphs
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_csv_output,
    read_table_rows,
    to_tuples,
    write_tables,
)

# Synthetic test files, including deliberately malformed records.
REPOSITORY_FILES = [
    (
        "Ada_Brook.csv",
        '\ufeffResearch Name,Title,Extra,title\r\nAda Brook,"Two\r\nlines, ""quoted"" \\",x,second\r\n\r\n',
    ),
    (
        "Zoë_O’Dale.csv",
        '\nKeywords,Research name\n" a;\nb ",\ntoo few\none,too,many\n"",Zoë',
    ),
    ("Header_Only.csv", "Title,Venue\n"),
    ("Empty.csv", "\ufeff"),
]


def write_input_files(tmp_path, files) -> str:
    for index, (name, content) in enumerate(files):
        path = tmp_path / "in" / str(index) / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "in")


def generate_well_formed_files() -> list[tuple[str, str]]:
    rng = random.Random(0)
    files = [("long", 'a,b\n"' + 'x""\n,' * 50_000 + '",y\n')]
    for index in range(200):
        buffer = io.StringIO()
        for _ in range(rng.randrange(5)):
            num_fields = rng.randrange(4)
            fields = [
                "".join(rng.choices('ab ,"\n\r\\é', k=rng.randrange(4)))
                for _ in range(num_fields)
            ]
            csv.writer(
                buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
        files.append((str(index), rng.choice(["", "\ufeff"]) + buffer.getvalue()))
    return files


def test_parsing_matches_python_csv_for_well_formed_files(spark):
    files = generate_well_formed_files()
    records_df = parse_csv_records(
        create_dataframe(spark, files, "file_name string, content string")
    )
    expected = [
        (name, fields, len(fields) == len(header))
        for name, header, fields in brute.records(files)
    ]
    assert_same_rows(records_df.select("file_name", "fields", "fits_header"), expected)


@pytest.mark.parametrize(
    ("piece_lines", "range_bytes"), [(1, 2**20), (3, 2**20), (2**14, 1000)]
)
def test_splitting_files_by_lines_and_bytes_preserves_records(
    spark, tmp_path, monkeypatch, piece_lines, range_bytes
):
    monkeypatch.setattr(pieces, "PIECE_LINES", piece_lines)
    long_file, *short_files = generate_well_formed_files()
    concatenated_csv = "".join(
        content.removeprefix("\ufeff") for _, content in short_files
    )
    bare_quotes_csv = 'a,b\n5" nail,x\n6" nail,"y\nz"\n' * 99
    files = [
        long_file,
        *short_files[:40],
        ("joined", "\n\r\n\n" + concatenated_csv * 5),
        ("inches", bare_quotes_csv),
    ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(range_bytes),
        "spark.sql.files.maxPartitionNum": "16",
    }
    with applied(spark, split_conf):
        chunks_df = folders.read_folder(spark, write_input_files(tmp_path, files))
    expected = [
        (name, fields, len(fields) == len(header))
        for name, header, fields in brute.records(files)
    ]
    assert_same_rows(
        parse_csv_records(chunks_df).select("file_name", "fields", "fits_header"),
        expected,
    )
    assert chunks_df.where("file_name = 'joined'").count() > 10


def test_unclosed_quote_does_not_collapse_file_into_one_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "PIECE_LINES", 10)
    chunks_df = folders.read_folder(
        spark,
        write_input_files(tmp_path, [("open.csv", 'a,b\n"open,x\n' + "1,2\n" * 500)]),
    )
    assert max(len(row.content) for row in chunks_df.collect()) < 60
    assert parse_csv_records(chunks_df).count() == 501


def test_reads_empty_hidden_and_long_files_from_viewfs_mount(spark, tmp_path):
    files = [
        ("Empty.csv", ""),
        ("_Zoë +50%[1].csv", "h\n1\n"),
        (".dot.csv", ""),
        ("Ré.csv", "h\n" + "2\n" * 40_000),
    ]
    folder = write_input_files(tmp_path, files)
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./exports", f"file://{folder}"
    )
    chunks_df = folders.read_folder(spark, f"viewfs://{mount_table}/exports")
    expected_paths = [
        (f"{index}/{name}", name) for index, (name, _) in enumerate(files)
    ]
    assert_same_rows(
        chunks_df.where("part = 0").select("path", "file_name"), expected_paths
    )
    assert_same_rows(
        parse_csv_records(chunks_df).groupBy("file_name").count(),
        [(files[1][0], 1), (files[3][0], 40_000)],
    )


def test_long_empty_and_hidden_files_are_all_loaded(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(pieces, "PIECE_LINES", 13)
    header = "a,b,c,d,e,f\n"
    record = 'Ada,"Two\nlines",L,V,1,2020\n'
    files = [
        ("Zoë_50%.csv", header + record * 99),
        ("_Cy_D.csv", header + record),
        ("No_Bytes.csv", ""),
    ]
    staff = [(1, "Zoë 50%"), (2, "_Cy D"), (3, "No Bytes")]
    folder = write_input_files(
        tmp_path, [*files, (".notes", "no export"), ("_SUCCESS", "")]
    )
    audit_df = exports.profile_folder_load(
        spark, write_tables(tmp_path / "data", staff=staff), folder
    )
    assert [row[2:] for row in sorted(to_tuples(audit_df))] == [
        (1, 99, 0, 99),
        (1, 1, 0, 1),
        (1, 0, 0, 0),
    ]
    assert (
        max(len(row.content) for row in folders.read_folder(spark, folder).collect())
        < 250
    )
    assert ".notes" in caplog.text and "_SUCCESS" not in caplog.text

    assert_same_rows(
        stream_profile_files(spark, folder, tmp_path / "out"),
        brute.parse_listing_rows(files[:1]),
    )
    assert (
        read_csv_output(spark, tmp_path / "out", "waiting_files")
        .first()
        .path.endswith("/_Cy_D.csv")
    )


def test_reconciliation_covers_every_edge_record_and_vertex_row(spark, tmp_path):
    lines = [
        "A,B,P,C",
        "1,2,3.0,5",
        "2,2,2.5,Unkown",
        "1,2,3",
        "x,9,y,1",
        "1,9,3.,1",
        "1,9,1,1",
    ]
    (tmp_path / "v.csv").write_text(
        "id,name,title\n1,Ada,Dean\n2.0,Ben,\nseven,Cy,\n,Dot,\n"
    )
    folder = write_input_files(tmp_path, [("e.csv", "\n".join(lines)), ("e.csv", "")])
    output_dir = tmp_path / "out"
    audit_df = exports.graph_files_reconcile(
        spark, Inputs(csv={"author_nodes": f"{tmp_path}/v.csv"}), folder, output_dir
    )
    assert_same_rows(
        audit_df,
        [("0/e.csv", 1, 1, 1, 1, 2, 1, 5.5), ("1/e.csv", 0, 0, 0, 0, 0, 0, 0.0)],
    )
    assert_same_rows(
        Outputs(spark, output_dir)["vertices"].read(),
        [(1, "Ada", "Dean"), (2, "Ben", None)],
    )
    expected_edges = [
        ("0/e.csv", 1, 2, 3.0, 5.0, 5.5),
        ("0/e.csv", 2, 2, 2.5, None, None),
    ]
    assert_same_rows(Outputs(spark, output_dir)["edges"].read(), expected_edges)
    assert_same_rows(
        read_csv_output(spark, output_dir, "left_out"),
        zip(["0/e.csv"] * 4, exports.EDGE_STATUSES, lines[3:]),
    )
    assert_same_rows(
        read_csv_output(spark, output_dir, "unparsed_vertices"),
        [('["seven","Cy",null]',), ('[null,"Dot",null]',)],
    )


def test_weighted_study_preserves_fractional_weights_across_edge_files(
    spark, data, tmp_path
):
    # Add 0.25 to each paper count to make it fractional. Edge files contain no negative numbers.
    rows = [
        row for row in read_table_rows(data, "collaborations") if "-" not in str(row)
    ]
    lines = [
        "{},{},{}.25,{}.0".format(*row)
        .replace("None.25", "Unkown")
        .replace("None.0", "")
        for row in rows
    ]
    folder = write_input_files(
        tmp_path,
        [
            ("e.csv", "\n".join(["A,B,P,C", *lines[part::3], "1,2"]))
            for part in range(3)
        ],
    )
    result_rows = edge_files_weighted_study(
        spark, data, folder, tmp_path / "out"
    ).collect()

    authors, _ = graphs.authors(data)
    edges = [
        (a, b, papers + 0.25 + citations / 2)
        for a, b, papers, citations in rows
        if None not in (papers, citations)
    ]
    for scope, (vertices, scope_edges) in graphs.scopes(
        authors, graphs.filter_induced_edges(authors, edges)
    ).items():
        adjacency, scope_rows = graphs.build_adjacency(scope_edges, weighted=True), [
            row for row in result_rows if row.scope == scope
        ]
        membership = {
            row.author_id: row.community
            for row in scope_rows
            if row.community is not None
        }
        assert membership.keys() == adjacency.keys()
        modularity = graphs.modularity(adjacency, membership)
        assert (
            modularity
            >= graphs.modularity(adjacency, graphs.sequential_louvain(adjacency)) - 0.03
        )
        strengths = {vertex: sum(adjacency[vertex].values()) for vertex in membership}
        expected = [
            (
                vertex,
                vertices[vertex][0],
                strengths.get(vertex, 0.0),
                rank,
                modularity if vertex in membership else None,
            )
            for vertex, rank in graphs.pagerank(vertices, adjacency).items()
        ]
        assert_same_rows(
            [(*row[1:5], row.modularity) for row in scope_rows],
            expected,
            tolerance=1e-7,
        )
    loaded_edges = graphs.filter_induced_edges(authors, rows)
    assert read_csv_output(spark, tmp_path / "out", "unweighted").count() == sum(
        None in row for row in loaded_edges
    )
    assert (
        read_csv_output(spark, tmp_path / "out", "left_out").count()
        == len(rows) - len(loaded_edges) + 3
    )


def test_rejects_output_path_inside_input_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside"):
        exports.repository_folder_combine(
            spark, str(tmp_path), f"file:{tmp_path}/other/../out"
        )


def test_profile_load_reports_counts_per_staff_row(spark, tmp_path):
    files = [
        (
            "Ada_Brook.csv",
            "a,b,c,d,e,f\nAda,T,L,V,7,2020\nAda,T,L,V,7,2020\nAda,U,L,V,12*,\nshort\n",
        ),
        ("Ada_Brook.csv", "a,b\nAda,Narrow\n"),
        ("Cy_Moss.csv", "a,b,c,d,e,f\n"),
        ("Not_Staff.csv", "a,b,c,d,e,f\nNot,T,L,V,9,2020\n"),
    ]
    staff = [(1, " Ada Brook"), (2, "Ada Brook"), (3, "Cy Moss"), (4, "No File")]
    data_dir = write_tables(tmp_path / "data", staff=staff)
    output_dir = tmp_path / "out"
    audit_df = exports.profile_folder_load(
        spark, data_dir, write_input_files(tmp_path, files), output_dir
    )
    assert_same_rows(audit_df, brute.audit_profile_files(files, staff))
    assert Outputs(spark, output_dir)["records"].read().count() == 4
    assert to_tuples(Outputs(spark, output_dir)["quarantine"].read()) == [
        ("Ada_Brook.csv", "short")
    ]


def test_positions_load_matches_columns_by_exact_header(spark, tmp_path):
    files = [
        ("a.csv", '\ufeff,Researcher,Position\n0,Ada,"Head, R&D"\n1,Ben\n'),
        ("b.csv", "Position,researcher\nDean,Cy\n"),
    ]
    positions_df = exports.positions_csv_load(spark, write_input_files(tmp_path, files))
    assert_same_rows(
        positions_df, [("a.csv", "Ada", "Head, R&D"), ("b.csv", None, "Dean")]
    )


def test_edge_columns_are_cast_by_position(spark, tmp_path):
    lines = [
        "only,two",
        "1,2,3,4",
        '"5",6,Unkown,',
        "1,2,3",
        ",2,3,4",
        "1,2,1.5,4",
        "Unkown,2,3,4",
        f"{10**18},2,3,4",
    ]
    files = [("edges.csv", "\n".join(lines))]
    output_dir = tmp_path / "out"
    assert_same_rows(
        exports.edge_csv_typed_load(
            spark, write_input_files(tmp_path, files), output_dir
        ),
        brute.edge_rows(files),
    )
    assert Outputs(spark, output_dir)["edges"].read().count() == 2
    assert_same_rows(
        Outputs(spark, output_dir)["quarantine"].read().select("record"),
        [(line,) for line in lines[3:]],
    )
