"""Column expressions for parsing and normalizing personal names and author lists."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = ", "
ORCID_PREFIX = ", ORCID: "
ORCID_PATTERN = r"[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]"
LATIN_ACCENTED_CODE_POINTS = range(0xE0, 0x180)


def split_names(author_list: Column | str) -> Column:
    """Split an author list into raw entries, including empty ones."""
    return F.split(author_list, NAME_SEPARATOR)


def plain_name(name: Column | str) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(name))


def normalized_name_set(author_list: Column | str) -> Column:
    """Return the distinct non-empty names in an author list, trimmed, lowercased and sorted."""
    names = F.array_remove(F.transform(split_names(author_list), plain_name), "")
    return F.sort_array(F.array_distinct(names))


def normalize_apostrophes(name: Column | str) -> Column:
    """Replace straight apostrophes in ``name`` with typographic ones."""
    return F.replace(name, F.lit("'"), F.lit("’"))


def name_key(name: Column | str) -> Column:
    """Build a join key for manually entered names that ignores case, surrounding spaces and apostrophe style."""
    return normalize_apostrophes(plain_name(name))


def title_case(name: Column) -> Column:
    """Capitalize every run of letters, including those after a hyphen, period or apostrophe.

    ``initcap`` only recognizes space-delimited words. That is enough for most names; the rest are first
    split into runs of letters and non-letters.
    """
    runs = F.regexp_extract_all(name, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized_runs = F.transform(
        runs, lambda run: F.when(run.rlike(r"\p{L}"), F.initcap(run)).otherwise(run)
    )
    return F.when(
        name.rlike(r"[^\p{L} .]|\.\p{L}"), F.array_join(capitalized_runs, "")
    ).otherwise(F.initcap(name))


def fix_mc_capitalization(name: Column | str) -> Column:
    """Restore the capital letter after a leading ``Mc`` in the last word, which title casing lowercases."""
    surname = F.substring_index(name, " ", -1)
    restored = F.concat(
        F.left(name, F.length(name) - F.length(surname) + 2),
        F.upper(F.substring(surname, 3, 1)),
        F.substr(surname, F.lit(4)),
    )
    return F.coalesce(
        F.when(F.substring(surname, 1, 2).isin("Mc", "MC", "mc", "mC"), restored), name
    )


def parse_orcid_entries(raw_entries: Column | str) -> Column:
    """Parse a string like ``Surname, Given, ORCID: <id>, Surname, ...`` into ``(orcid, spelling)`` structs."""
    id_pattern = f"{ORCID_PREFIX}({ORCID_PATTERN})"
    entries = F.zip_with(
        F.regexp_extract_all(raw_entries, F.lit(id_pattern), 1),
        F.split(raw_entries, id_pattern),
        lambda orcid, raw_name: F.struct(
            orcid.alias("orcid"),
            F.trim(F.regexp_replace(raw_name, rf"\A{NAME_SEPARATOR}", "")).alias(
                "spelling"
            ),
        ),
    )
    return F.filter(
        entries, lambda entry: entry["orcid"].isNotNull() & (entry["spelling"] != "")
    )


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, removing accents, punctuation and middle initials."""
    accent_map = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, LATIN_ACCENTED_CODE_POINTS)
    }
    unaccented = F.translate(
        F.lower(name), "".join(accent_map), "".join(accent_map.values())
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(unaccented, r"[\p{M}'’]", ""), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.filter(tokens, lambda token, index: (index == 0) | (F.length(token) > 1))
