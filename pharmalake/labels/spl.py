"""Extract fields from a single SPL document.

Spark's XML functions can't handle mixed content or find namespaced elements at arbitrary depth, and
they fail on malformed documents. This module only extracts values; all further processing runs in Spark.
"""

from collections.abc import Iterable
from functools import cached_property
from xml.etree.ElementTree import Element

from pharmalake.sources.markup import text_of

NAMESPACE = "{urn:hl7-org:v3}"

# SPL section and relationship codes, and the OIDs of the NDC and DUNS identifier systems.
PANEL_SECTION = "51945-4"
INTERACTIONS_SECTION = "34073-7"
REPACKAGED_FROM_CODE = "C64637"
NDC_SYSTEM = "2.16.840.1.113883.6.69"
DUNS_SYSTEM = "1.3.6.1.4.1.519.1"

# Phrases that introduce a manufacturer statement, in priority order.
MANUFACTURER_PHRASES = (
    "Manufactured by",
    "Manufactured By",
    "manufactured by",
    "Manufactured For",
    "Manufactured for",
    "MANUFACTURED For",
    "Distributor",
    "Manufactured in",
    "Made in",
)

# Extractable fields and their Spark types. Each field name is a method of `Label`.
LABEL_FIELD_TYPES = {
    "set_id": "string",
    "document_id": "string",
    "version_number": "string",
    "effective_date": "string",
    "market_status": "string",
    "application_number": "string",
    "ndcs": "array<string>",
    "interaction_text": "string",
    "organization_text": "string",
    "organizations": """array<struct<dun: string, org_name: string, org_type: string,
        acts: array<struct<code: string, name: string, items: array<string>>>>>""",
    "panels": """array<struct<section_id: string, text: string,
        pictures: array<struct<image_id: string, image: string>>>>""",
    "repackagings": "array<struct<product_ndc: string, source_ndc: string>>",
}


def _find_elements(element: Element, path: str) -> list[Element]:
    """Return the elements matching a slash-separated path of child tags."""
    matches = [element]
    for tag in path.split("/"):
        matches = [
            child for parent in matches for child in parent.findall(NAMESPACE + tag)
        ]
    return matches


def _get_attribute_values(elements: Iterable[Element], attribute: str) -> list[str]:
    return [
        element.get(attribute) for element in elements if attribute in element.attrib
    ]


def _get_first_attribute(
    elements: Iterable[Element], attribute: str, default: str | None = ""
) -> str | None:
    return next(iter(_get_attribute_values(elements, attribute)), default)


def _has_code(element: Element, code: str) -> bool:
    return code in _get_attribute_values(_find_elements(element, "code"), "code")


class Label:
    def __init__(self, root: Element):
        self.root = root

    @cached_property
    def _parents(self) -> dict[Element, Element]:
        return {child: parent for parent in self.root.iter() for child in parent}

    def _anywhere(self, path: str) -> list[Element]:
        """Return the elements matching `path` at any depth, in document order."""
        first_tag, _, subpath = path.partition("/")
        start_elements = list(self.root.iter(NAMESPACE + first_tag))
        if not subpath:
            return start_elements
        matches = {
            element
            for start in start_elements
            for element in _find_elements(start, subpath)
        }
        return [
            element
            for element in self.root.iter(NAMESPACE + subpath.rpartition("/")[2])
            if element in matches
        ]

    def set_id(self) -> str:
        return _get_first_attribute(_find_elements(self.root, "setId"), "root")

    def document_id(self) -> str:
        return _get_first_attribute(_find_elements(self.root, "id"), "root")

    def version_number(self) -> str:
        return _get_first_attribute(_find_elements(self.root, "versionNumber"), "value")

    def effective_date(self) -> str:
        return _get_first_attribute(_find_elements(self.root, "effectiveTime"), "value")

    def market_status(self) -> str:
        return _get_first_attribute(
            self._anywhere("subjectOf/approval/code"), "displayName"
        )

    def application_number(self) -> str:
        return _get_first_attribute(
            self._anywhere("subjectOf/approval/id"), "extension"
        )

    def ndcs(self) -> list[str]:
        codes = self._anywhere("containerPackagedProduct/code")
        return [
            code.get("code", "")
            for code in codes
            if code.get("codeSystem") == NDC_SYSTEM
        ]

    def interaction_text(self) -> str:
        section_codes = [
            code
            for code in self._anywhere("code")
            if code.get("code") == INTERACTIONS_SECTION
        ]
        return "".join(
            text_of(self._parents[code])
            for code in section_codes
            if code is not self.root
        )

    def organization_text(self) -> str | None:
        texts = [text_of(text) for text in self._anywhere("text")]
        statements = (
            [text for text in texts if phrase in text]
            for phrase in MANUFACTURER_PHRASES
        )
        return next((max(matches, key=len) for matches in statements if matches), None)

    def organizations(self) -> list[dict]:
        author_type = "Repacker" if self._repackaged() else "Labeler"
        organizations = []
        for author in _find_elements(
            self.root, "author/assignedEntity/representedOrganization"
        ):
            organizations.append(
                _parse_organization(
                    author,
                    author_type,
                    _get_first_attribute(_find_elements(author, "id"), "extension"),
                    [],
                )
            )
            for entity in _find_elements(
                author, "assignedEntity/assignedOrganization/assignedEntity"
            ):
                acts = [
                    _parse_activity(act)
                    for act in _find_elements(entity, "performance/actDefinition")
                ]
                for establishment in _find_elements(entity, "assignedOrganization"):
                    organizations.append(
                        _parse_organization(
                            establishment,
                            "Functioner",
                            _format_establishment_ids(establishment),
                            acts,
                        )
                    )
        return organizations

    def panels(self) -> list[dict]:
        return [
            {
                "section_id": _get_first_attribute(panel.iter(), "root"),
                "text": text_of(panel),
                "pictures": self._pictures(panel),
            }
            for panel in self._anywhere("section")
            if _has_code(panel, PANEL_SECTION)
        ]

    def repackagings(self) -> list[dict]:
        return [
            {
                "product_ndc": _get_first_attribute(
                    _find_elements(self._parents[entity], "code"), "code", None
                ),
                "source_ndc": source_ndc,
            }
            for entity in self._repackaged()
            if entity is not self.root
            for source_ndc in _get_attribute_values(
                _find_elements(entity, "definingMaterialKind/code"), "code"
            )
        ]

    def _repackaged(self) -> list[Element]:
        return [
            entity
            for entity in self._anywhere("asEquivalentEntity")
            if _has_code(entity, REPACKAGED_FROM_CODE)
        ]

    @cached_property
    def _media_by_id(self) -> dict[str, list[Element]]:
        by_id = {}
        for element in self._anywhere("observationMedia"):
            by_id.setdefault(element.get("ID"), []).append(element)
        return by_id

    def _pictures(self, panel: Element) -> list[dict]:
        """Return the images defined in the panel, falling back to those it references."""
        media = list(panel.iter(NAMESPACE + "observationMedia")) or [
            element
            for media_id in _get_attribute_values(
                panel.iter(NAMESPACE + "renderMultiMedia"), "referencedObject"
            )
            for element in self._media_by_id.get(media_id, [])
        ]
        return [_parse_image(element) for element in media]


def _parse_image(element: Element) -> dict:
    return {
        "image_id": element.get("ID", ""),
        "image": _get_first_attribute(
            _find_elements(element, "value/reference"), "value"
        ),
    }


def _parse_organization(
    element: Element, org_type: str, dun: str, acts: list[dict]
) -> dict:
    name = next(map(text_of, _find_elements(element, "name")), "")
    return {"dun": dun, "org_name": name, "org_type": org_type, "acts": acts}


def _format_establishment_ids(establishment: Element) -> str:
    """Join the establishment's DUNS number and first non-DUNS identifier with '/'."""
    ids = _find_elements(establishment, "id")
    duns_ids = [element for element in ids if element.get("root") == DUNS_SYSTEM]
    other_ids = [element for element in ids if element not in duns_ids]
    return "/".join(
        _get_attribute_values(duns_ids, "extension")[:1]
        + _get_attribute_values(other_ids, "extension")[:1]
    )


def _parse_activity(definition: Element) -> dict:
    codes = _find_elements(definition, "code")
    items = _find_elements(
        definition, "product/manufacturedProduct/manufacturedMaterialKind/code"
    )
    return {
        "code": _get_first_attribute(codes, "code", None),
        "name": _get_first_attribute(codes, "displayName"),
        "items": _get_attribute_values(items, "code"),
    }
