"""Parameters and fixed vocabularies of the registry jobs.

Everything a deployment may want to change (the region, the id prefix, the shrink
limit, the mention phrases) is a parameter with the default used by the published
subset. The vocabularies below are the values the registry itself defines.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Region:
    """A region of the registry: a country and one of its subdivisions.

    v2 records match on ``country_code`` plus the subdivision code or name inside one
    location; v1 records match on the GeoNames admin1 id, or on the country plus the
    ``state_code`` (``<country>-<code>``) or ``state`` of an address.
    """

    name: str
    country_code: str
    subdivision_code: str
    subdivision_name: str
    admin1_id: int

    @property
    def v1_state_code(self) -> str:
        return f"{self.country_code}-{self.subdivision_code}"


SAXONY = Region("saxony", "DE", "SN", "Saxony", 2842566)
BAVARIA = Region("bavaria", "DE", "BY", "Bavaria", 7100103)

# Prefix of organization ids; the key is the last path segment after it.
ID_HOST = "registry.example/"
KEY_WIDTH = 9

# Share of records the subset may lose against the last accepted release.
SHRINK_LIMIT = 0.20

# Licence of the published registry data.
LICENSE = "CC0-1.0"

# Organization types in the order the search page lists them.
TYPE_VOCABULARY = [
    "education", "funder", "healthcare", "company", "archive",
    "nonprofit", "government", "facility", "other",
]

# Relationship types, in the column order of the flat table.
RELATIONSHIP_TYPES = ["parent", "child", "related", "predecessor", "successor"]

# Relationship types in profile display order; unknown types sort before all of them.
RELATIONSHIP_DISPLAY_ORDER = ["parent", "predecessor", "child", "successor", "related"]

# Name types and the groups a profile shows, in display order.
NAME_GROUPS = ["display", "alias", "acronym", "label"]

# External-id types: (v2 type, v1 map key, flat-table column).
EXTERNAL_ID_TYPES = [
    ("isni", "ISNI", "isni"),
    ("fundref", "FundRef", "fundref"),
    ("wikidata", "Wikidata", "wikidata"),
]

# Labels and resolver prefixes of external-id types (type, label, url prefix).
EXTERNAL_ID_RESOLVERS = [
    ("wikidata", "Wikidata", "https://www.wikidata.org/wiki/"),
    ("isni", "ISNI", "https://isni.org/isni/"),
    ("fundref", "Funder ID (Crossref)", "https://doi.org/10.13039/"),
    ("grid", "GRID", "https://grid.ac/institutes/"),
]

# Default companion source: the works index.
DEFAULT_COMPANION_SOURCE = "works_index"

# Mention phrases of the issue-link rules.
BODY_FIELD = "Registry ID:"
COMMENT_PHRASE = "Assigned Registry ID https://"

# The flat table's columns, in file order.
FLAT_COLUMNS = [
    "org_id", "display_name", "acronyms", "alt_names", "types", "city", "status",
    "established", "created", "modified", "isni", "fundref", "wikidata_id", "website",
    "parents", "children", "related", "predecessors", "successors",
]
