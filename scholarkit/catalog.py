"""Declared schemas of the snapshot's 27 tables.

Each table is stored under its lower-case name.  Columns are listed in file
order as ``name TYPE``; ``NOT NULL`` marks a declared-required column.  Two
deliberate widenings against the snapshot's original declaration: every ``mag``
column is BIGINT (values exceed 2^31) and ``updated_date`` is a TIMESTAMP (the
delivered data carries a time of day).  The URL form of an entity id is kept in
the ``original_id`` column of each external-id table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The declared schemas, in the snapshot's own table order.
DECLARED = {
    "authors": "id BIGINT NOT NULL, orcid STRING, display_name STRING, display_name_alternatives STRING, works_count INT, cited_by_count INT, last_known_institution STRING, works_api_url STRING NOT NULL, updated_date TIMESTAMP",
    "authors_ids": "author_id BIGINT NOT NULL, original_id STRING, orcid STRING, scopus STRING, twitter STRING, wikipedia STRING, mag BIGINT",
    "authors_counts_by_year": "author_id BIGINT NOT NULL, year INT NOT NULL, works_count INT, cited_by_count INT",
    "concepts": "id BIGINT NOT NULL, wikidata STRING, display_name STRING, level INT, description STRING, works_count INT, cited_by_count INT, image_url STRING, image_thumbnail_url STRING, works_api_url STRING NOT NULL, updated_date TIMESTAMP",
    "concepts_ancestors": "concept_id BIGINT NOT NULL, ancestor_id STRING NOT NULL",
    "concepts_counts_by_year": "concept_id BIGINT NOT NULL, year INT NOT NULL, works_count INT, cited_by_count INT",
    "concepts_ids": "concept_id BIGINT NOT NULL, original_id STRING, wikidata STRING, wikipedia STRING, umls_aui STRING, umls_cui STRING NOT NULL, mag BIGINT",
    "concepts_related_concepts": "concept_id BIGINT NOT NULL, related_concept_id BIGINT NOT NULL, score FLOAT",
    "institutions": "id BIGINT NOT NULL, ror STRING, display_name STRING, country_code STRING, type STRING, homepage_url STRING, image_url STRING, image_thumbnail_url STRING, display_name_acronyms STRING, display_name_alternatives STRING, works_count INT, cited_by_count INT, works_api_url STRING NOT NULL, updated_date TIMESTAMP",
    "institutions_associated_institutions": "institution_id BIGINT NOT NULL, associated_institution_id BIGINT NOT NULL, relationship STRING",
    "institutions_counts_by_year": "institution_id BIGINT NOT NULL, year INT NOT NULL, works_count INT, cited_by_count INT",
    "institutions_geo": "institution_id BIGINT NOT NULL, city STRING, geonames_city_id STRING, region STRING, country_code STRING, country STRING, latitude FLOAT, longitude FLOAT",
    "institutions_ids": "institution_id BIGINT NOT NULL, original_id STRING, ror STRING, grid STRING, wikipedia STRING, wikidata STRING, mag BIGINT",
    "works": "id BIGINT NOT NULL, doi STRING, title STRING, display_name STRING, publication_year INT, publication_date STRING, type STRING, cited_by_count INT, is_retracted BOOLEAN, is_paratext BOOLEAN, cited_by_api_url STRING, abstract_inverted_index STRING",
    "works_authorships": "work_id BIGINT NOT NULL, author_position STRING, author_id STRING, institution_id STRING",
    "works_alternate_host_venues": "work_id BIGINT NOT NULL, alternate_host_venue BIGINT NOT NULL",
    "works_biblio": "work_id BIGINT NOT NULL, volume STRING, issue STRING, first_page STRING, last_page STRING",
    "works_concepts": "work_id BIGINT NOT NULL, concept_id BIGINT NOT NULL, score FLOAT",
    "works_host_venues": "work_id BIGINT NOT NULL, venue_id BIGINT NOT NULL, url STRING, is_oa BOOLEAN, version STRING, licence STRING",
    "works_ids": "work_id BIGINT NOT NULL, original_id STRING, doi STRING, mag BIGINT, pmid STRING",
    "works_mesh": "work_id BIGINT NOT NULL, descriptor_ui STRING, descriptor_name STRING, qualifier_ui STRING, qualifier_name STRING",
    "works_open_access": "work_id BIGINT NOT NULL, is_oa BOOLEAN, oa_status STRING, oa_url STRING",
    "works_related_works": "work_id BIGINT NOT NULL, related_work_id BIGINT NOT NULL",
    "works_referenced_works": "work_id BIGINT NOT NULL, referenced_work_id BIGINT NOT NULL",
    "venues": "id BIGINT NOT NULL, issn_l STRING, issn STRING, display_name STRING, publisher STRING, works_count INT, cited_by_count INT, is_oa BOOLEAN, is_in_doaj BOOLEAN, homepage_url STRING, works_api_url STRING, updated_date TIMESTAMP",
    "venues_counts_by_year": "venue_id BIGINT NOT NULL, year INT NOT NULL, works_count INT, cited_by_count INT",
    "venues_ids": "venue_id BIGINT NOT NULL, original_id STRING, issn_l STRING, issn STRING, mag BIGINT",
}

# The twelve tables a delivered snapshot carries, in load order.
CORE_TABLES = (
    "works",
    "works_ids",
    "works_referenced_works",
    "works_concepts",
    "works_authorships",
    "works_mesh",
    "works_host_venues",
    "authors",
    "concepts",
    "concepts_ancestors",
    "institutions",
    "venues",
)

# List-valued text columns that get an ``<column>_array`` column appended on load.
LIST_COLUMNS = {
    "authors": ("display_name_alternatives",),
    "concepts_ids": ("umls_aui", "umls_cui"),
    "institutions": ("display_name_acronyms", "display_name_alternatives"),
    "venues": ("issn",),
    "venues_ids": ("issn",),
}

# Entity keys declared as text; they hold digits, prefixed ids or URLs.
TEXT_KEY_COLUMNS = {
    "works_authorships": ("author_id", "institution_id"),
    "authors": ("last_known_institution",),
    "concepts_ancestors": ("ancestor_id",),
}

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "FLOAT": T.FloatType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type_name: str
    required: bool

    @property
    def data_type(self) -> T.DataType:
        return _TYPES[self.type_name]


def columns(table: str) -> list[Column]:
    """Declared columns of ``table`` in file order; unknown names raise KeyError."""
    if table not in DECLARED:
        raise KeyError(f"unknown table {table!r}; known: {', '.join(sorted(DECLARED))}")
    out = []
    for spec in DECLARED[table].split(","):
        parts = spec.split()
        out.append(Column(parts[0], parts[1], parts[2:] == ["NOT", "NULL"]))
    return out


def column_names(table: str) -> list[str]:
    return [c.name for c in columns(table)]


def required_columns(table: str) -> list[str]:
    return [c.name for c in columns(table) if c.required]


def schema(table: str) -> T.StructType:
    """Spark schema of ``table``; every field nullable, as file readers produce."""
    return T.StructType([T.StructField(c.name, c.data_type, True) for c in columns(table)])
