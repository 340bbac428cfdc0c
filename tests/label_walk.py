"""Pure-Python reference implementation of the label jobs, based on DOM traversal."""

import re
from collections import Counter, defaultdict
from xml.dom.minidom import Element, Text, parseString
from xml.parsers.expat import ExpatError

from pharmalake.labels.spl import MANUFACTURER_PHRASES

NAMESPACE = "urn:hl7-org:v3"


def ndc11(code: str) -> str | None:
    if re.fullmatch(r"\d{11}", code):
        return code
    if re.fullmatch(r"\d{4}-\d{4}-\d\d|\d{5}-\d{3}-\d\d|\d{5}-\d{4}-\d\d?", code):
        return "".join(
            segment.zfill(width) for segment, width in zip(code.split("-"), (5, 4, 2))
        )
    return None


def text(node) -> str:
    return node.data if isinstance(node, Text) else "".join(map(text, node.childNodes))


def find(root: Element, path: str) -> list[Element]:
    """Return the elements matching `path` relative to `root`, at any depth if the path starts with '//'."""
    tag_names = path.strip("/").split("/")

    def matches_path(node) -> bool:
        for tag_name in reversed(tag_names):
            if (node.namespaceURI, node.localName) != (NAMESPACE, tag_name):
                return False
            node = node.parentNode
        return path.startswith("//") or node is root

    return list(
        filter(matches_path, root.getElementsByTagNameNS(NAMESPACE, tag_names[-1]))
    )


def values(root: Element, path: str) -> list[str]:
    path, attribute = path.split("/@")
    return [
        node.getAttribute(attribute)
        for node in find(root, path)
        if node.hasAttribute(attribute)
    ]


def first(root: Element, path: str) -> str:
    return [*values(root, path), ""][0]


def _extract_texts(root: Element) -> tuple:
    section_codes = [
        code for code in find(root, "//code") if code.getAttribute("code") == "34073-7"
    ]
    statements = [
        (rank, -len(text(node)), position, text(node))
        for rank, phrase in enumerate(MANUFACTURER_PHRASES)
        for position, node in enumerate(find(root, "//text"))
        if phrase in text(node)
    ]
    return "".join(text(code.parentNode) for code in section_codes), (
        min(statements)[-1] if statements else None
    )


def _add_organizations(rows: dict, label_key: tuple, root: Element) -> None:
    author_path = "author/assignedEntity/representedOrganization"
    authors = find(root, author_path)
    sites = find(root, author_path + "/assignedEntity/assignedOrganization" * 2)
    is_repackaged = "C64637" in values(root, "//asEquivalentEntity/code/@code")
    ordered_orgs = [
        node for node in root.getElementsByTagName("*") if node in authors + sites
    ]
    for org_no, node in enumerate(ordered_orgs, 1):
        name = "".join(map(text, find(node, "name")[:1]))
        if node in authors:
            org_type = "Repacker" if is_repackaged else "Labeler"
            rows["label_organizations"].append(
                (*label_key, org_no, first(node, "id/@extension"), name, org_type)
            )
            continue
        identifiers = {
            id_node.getAttribute("root")
            != "1.3.6.1.4.1.519.1": id_node.getAttribute("extension")
            for id_node in reversed(find(node, "id"))
            if id_node.hasAttribute("extension")
        }
        site_key = (
            *label_key,
            org_no,
            "/".join(identifiers[is_non_duns] for is_non_duns in sorted(identifiers)),
        )
        rows["label_organizations"].append((*site_key, name, "Functioner"))
        acts_by_code = defaultdict(list)
        for act in find(node.parentNode, "performance/actDefinition"):
            if values(act, "code/@code"):
                acts_by_code[first(act, "code/@code")].append(act)
        for code, acts in acts_by_code.items():
            path = "product/manufacturedProduct/manufacturedMaterialKind/code/@code"
            for item in [item for act in acts for item in values(act, path)] or [None]:
                rows["label_establishment_items"].append(
                    (*site_key, code, first(acts[0], "code/@displayName"), item)
                )


def _add_panels(
    rows: dict, label_key: tuple, root: Element, declared_ndcs: set[str]
) -> None:
    panels = [
        section
        for section in find(root, "//section")
        if "51945-4" in values(section, "code/@code")
    ]
    for panel_no, panel in enumerate(panels, 1):
        root_ids = [
            node.getAttribute("root")
            for node in panel.getElementsByTagName("*")
            if node.hasAttribute("root")
        ]
        media_nodes = find(panel, "//observationMedia") or [
            media_node
            for referenced_id in values(panel, "//renderMultiMedia/@referencedObject")
            for media_node in find(root, "//observationMedia")
            if media_node.getAttribute("ID") == referenced_id
        ]
        for image_no, media_node in enumerate(media_nodes, 1):
            image_fields = (
                image_no,
                media_node.getAttribute("ID"),
                first(media_node, "value/reference/@value"),
            )
            rows["label_panel_images"].append(
                (*label_key, panel_no, [*root_ids, ""][0], *image_fields)
            )
        valid_no = 0
        pattern = r"(?a)\d{4,5}\s*-\s*\d{3,6}\s*-\s*\d{1,2}|\d{11}|\d{10}"
        for mention_no, mention in enumerate(
            re.findall(pattern, text(panel).replace("–", "-")), 1
        ):
            code = "".join(mention.split())
            is_valid = code in declared_ndcs
            valid_no += is_valid
            rows["label_panel_ndcs"].append(
                (
                    *label_key,
                    panel_no,
                    mention_no,
                    code,
                    is_valid,
                    valid_no if is_valid else None,
                )
            )


def _build_label_image_rows(rows: dict) -> list[tuple]:
    pairs = set()
    for zip_file, set_id, panel_no, _, image_no, _, image in rows["label_panel_images"]:
        join_key = (zip_file, panel_no, image_no)
        codes = [
            row[4]
            for row in rows["label_panel_ndcs"]
            if (row[0], row[2], row[6]) == join_key
        ]
        filename_ndcs = set(
            map(ndc11, re.findall(r"\d{4,5}-\d{3,6}(?:-\d\d?)?|\d{11}|\d{10}", image))
        ) - {None}
        codes += [
            row[3]
            for row in rows["label_ndcs"]
            if row[1] == set_id and row[4] in filename_ndcs
        ]
        pairs |= {(set_id, code, ndc11(code), image) for code in codes}
    base_url = "https://labels.example"
    return [
        (
            *pair,
            f"{base_url}/image.cfm?name={pair[3]}&setid={pair[0]}",
            f"{base_url}/drugInfo.cfm?setid={pair[0]}",
        )
        for pair in pairs
    ]


def _compute_metrics(rows: dict, labels: dict[tuple, Element]) -> list[tuple]:
    statuses = {
        (label_key[1], first(root, "//subjectOf/approval/code/@displayName"))
        for label_key, root in labels.items()
    }
    metrics = []
    for set_id, status in statuses:
        org_types = Counter(
            row[5] for row in rows["label_organizations"] if row[1] == set_id
        )
        counts = (org_types["Functioner"], org_types["Labeler"], org_types["Repacker"])
        has_text = any(row[1] == set_id and row[3] for row in rows["label_texts"])
        if org_types:
            metrics.append(
                (
                    set_id,
                    status,
                    *counts,
                    "Yes" * has_text,
                    "yes" * (counts[:2] == (0, 1)),
                    org_types.total(),
                )
            )
    return metrics


def parse_labels(documents: dict[str, str]) -> dict[tuple, Element]:
    """Return the root element of each well-formed XML document, keyed by archive name and set ID."""
    labels = {}
    for zip_file, xml in documents.items():
        try:
            root = parseString(xml).documentElement
        except ExpatError:
            continue
        labels[zip_file, first(root, "setId/@root")] = root
    return labels


def extract_repackaging_links(labels: dict[tuple, Element]) -> list[tuple]:
    return [
        (product, source)
        for root in labels.values()
        for entity in find(root, "//asEquivalentEntity")
        if "C64637" in values(entity, "code/@code")
        for product in values(entity.parentNode, "code/@code")[:1]
        for source in values(entity, "definingMaterialKind/code/@code")
    ]


def build_expected_label_results(
    labels: dict[tuple, Element],
) -> dict[str, list[tuple]]:
    """Return the expected rows of each label job, keyed by job name."""
    rows = defaultdict(list)
    for label_key, root in labels.items():
        codes = find(root, "//containerPackagedProduct/code")
        codes = [
            code.getAttribute("code")
            for code in codes
            if code.getAttribute("codeSystem").endswith("883.6.69")
        ]
        rows["label_ndcs"] += [
            (*label_key, ndc_no, code, ndc11(code))
            for ndc_no, code in enumerate(codes, 1)
        ]
    declared_ndcs = {row[3] for row in rows["label_ndcs"]}
    for label_key, root in labels.items():
        rows["label_texts"].append((*label_key, *_extract_texts(root)))
        _add_organizations(rows, label_key, root)
        _add_panels(rows, label_key, root, declared_ndcs)
    return rows | {
        "ndc_label_images": _build_label_image_rows(rows),
        "label_organization_metrics": _compute_metrics(rows, labels),
    }
