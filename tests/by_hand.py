"""Sequential reference implementations for verifying the Spark jobs, one fetch, upload or script at a time."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import tarfile
import zipfile
import zlib
from datetime import date
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

LAST_MODIFIED_COLUMN = "content_history_last_modified"
LINEAGE_COLUMNS = [LAST_MODIFIED_COLUMN, "source_version_id", "ingested_at_utc"]


def sort_fetches(fetches: list[dict]) -> list[dict]:
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def compute_version_id(fetch: dict) -> str:
    etag = re.sub('^"+|"+$', "", fetch.get("etag") or "")
    return (
        hashlib.sha256("|".join([etag, fetch.get("last_modified") or ""]).encode())
        .digest()[:8]
        .hex()
    )


@cache
def unzip(payload: bytes | None) -> tuple[str | None, bytes | None, str | None]:
    """Extract the catalog XML from a ZIP payload and return (member name, content, error)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
        for pattern in (r"cwec_latest\.xml", r"(?is).*\.xml"):
            for entry in archive.infolist():
                if re.fullmatch(pattern, entry.filename):
                    return entry.filename, archive.read(entry), None
    except (zipfile.BadZipFile, zlib.error):
        return None, None, "bad_zip"
    return None, None, "no_xml"


def _find_elements(node, *path: str) -> list:
    children = [child for child in node.childNodes if child.localName == path[0]]
    return (
        children
        if len(path) == 1
        else [leaf for child in children for leaf in _find_elements(child, *path[1:])]
    )


def _extract_padded_text(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return (
        f" {''.join(map(_extract_padded_text, node.childNodes))} "
        if node.nodeType == node.ELEMENT_NODE
        else ""
    )


def _extract_texts(nodes: list) -> list[str]:
    return [re.sub(r"\s+", " ", _extract_padded_text(node)).strip() for node in nodes]


def _extract_child_texts(node, *names: str) -> dict:
    return {
        name: [*_extract_texts(_find_elements(node, name.title())), ""][0]
        for name in names
    }


def _parse_weakness(node) -> dict:
    raw_dates = _extract_texts(
        _find_elements(node, "Content_History", "Modification", "Modification_Date")
    )
    valid_dates = []
    for text in raw_dates:
        try:
            valid_dates.append(
                date(
                    *map(
                        int,
                        re.fullmatch(
                            r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text
                        ).groups(),
                    )
                ).isoformat()
            )
        except (AttributeError, ValueError):
            pass
    mapping_notes = [
        {
            **_extract_child_texts(note, "usage", "rationale", "comments"),
            "reasons": [
                {"type": r.getAttribute("Type"), "value": _extract_texts([r])[0]}
                for r in _find_elements(note, "Reasons", "Reason")
            ],
        }
        for note in _find_elements(node, "Mapping_Notes")
    ]
    nested_fields = {
        "alternative_terms": [
            _extract_child_texts(n, "term", "description")
            for n in _find_elements(node, "Alternate_Terms", "Alternate_Term")
        ],
        "potential_mitigations": [
            {
                "mitigation_id": n.getAttribute("Mitigation_ID"),
                **_extract_child_texts(n, "phase", "strategy", "description"),
            }
            for n in _find_elements(node, "Potential_Mitigations", "Mitigation")
        ],
        "demonstrative_examples": [
            {
                "example_id": n.getAttribute("Demonstrative_Example_ID"),
                **_extract_child_texts(n, "intro_text"),
                **{
                    k: "\n".join(
                        t for t in _extract_texts(_find_elements(n, k.title())) if t
                    )
                    for k in ("body_text", "example_code")
                },
            }
            for n in _find_elements(
                node, "Demonstrative_Examples", "Demonstrative_Example"
            )
        ],
        "selected_observed_examples": [
            _extract_child_texts(n, "reference", "description", "link")
            for n in _find_elements(node, "Observed_Examples", "Observed_Example")
        ],
        "vulnerability_mapping_notes": [*mapping_notes, {}][0],
    }
    return {
        "weakness_id": node.getAttribute("ID"),
        "title": node.getAttribute("Name"),
        **_extract_child_texts(
            node, "description", "extended_description", "likelihood_of_exploit"
        ),
        **{
            name: json.dumps(value, ensure_ascii=False)
            for name, value in nested_fields.items()
        },
        LAST_MODIFIED_COLUMN: max(valid_dates or raw_dates or [""]),
    }


@cache
def _parse_catalog(xml: bytes) -> list[dict] | None:
    try:
        root = minidom.parseString(xml.decode()).documentElement
    except (ExpatError, UnicodeDecodeError):
        return None
    return [
        _parse_weakness(node) for node in root.getElementsByTagNameNS("*", "Weakness")
    ]


def parse_snapshot(fetch: dict) -> tuple[list[dict] | None, str | None]:
    """Parse a fetch into (records, rejection reason). The reason is None for a valid snapshot."""
    _, xml, error = unzip(fetch.get("payload"))
    if fetch.get("error_type") is not None or error:
        return None, error if fetch.get("error_type") is None else "fetch_error"
    records = _parse_catalog(xml)
    if not records:
        return records, "bad_xml" if records is None else "no_records"
    return records, (
        None
        if len({r["weakness_id"] for r in records}) == len(records)
        else "duplicate_id"
    )


def get_valid_fetches(fetches: list[dict]) -> list[dict]:
    return [
        fetch for fetch in sort_fetches(fetches) if parse_snapshot(fetch)[1] is None
    ]


def expected_fetch_outcomes(fetches: list[dict]) -> dict[int, tuple[str, str | None]]:
    """Return the expected (status, reason) for each fetch ID."""
    current_versions, outcomes = {}, {}
    for fetch in sort_fetches(fetches):
        forced = re.fullmatch(
            r"(?i)\s*(1|t|true|y|yes)\s*", fetch.get("force_flag") or ""
        )
        if fetch.get("error_type") is not None:
            outcome = "failed", "fetch_error"
        elif not forced and current_versions.get(
            fetch["catalog_id"]
        ) == compute_version_id(fetch):
            outcome = "skipped", "source_unchanged"
        elif error := unzip(fetch.get("payload"))[2]:
            outcome = "failed", error
        else:
            outcome, current_versions[fetch["catalog_id"]] = (
                "completed",
                None,
            ), compute_version_id(fetch)
        outcomes[fetch["fetch_id"]] = outcome
    return outcomes


def completed(fetches: list[dict]) -> list[dict]:
    outcomes = expected_fetch_outcomes(fetches)
    return [
        fetch
        for fetch in sort_fetches(fetches)
        if outcomes[fetch["fetch_id"]][0] == "completed"
    ]


def merged(bronze: list[dict], fetches: list[dict]) -> list[dict]:
    """Merge the fetches into bronze sequentially, tagging each row with the last ``merge_action`` that wrote it."""
    catalogs: dict[int, dict] = {}
    for row in bronze:
        catalogs.setdefault(row["catalog_id"], {})[row["weakness_id"]] = {
            **row,
            "merge_action": "kept",
        }
    for fetch in fetches:
        existing_rows = catalogs.get(fetch["catalog_id"], {})
        merged_rows = {}
        for record in parse_snapshot(fetch)[0]:
            row = existing_rows.get(record["weakness_id"])
            if (
                row is None
                or (row[LAST_MODIFIED_COLUMN] or "") != record[LAST_MODIFIED_COLUMN]
            ):
                row = {
                    "catalog_id": fetch["catalog_id"],
                    **record,
                    "source_version_id": compute_version_id(fetch),
                    "ingested_at_utc": fetch["fetched_at"].isoformat(
                        timespec="microseconds"
                    ),
                    "merge_action": "updated" if row else "inserted",
                }
            merged_rows[record["weakness_id"]] = row
        catalogs[fetch["catalog_id"]] = merged_rows
    return [row for rows in catalogs.values() for row in rows.values()]


def merge_latest_snapshots(bronze: list[dict], fetches: list[dict]) -> list[dict]:
    return merged(
        bronze,
        list(
            {
                fetch["catalog_id"]: fetch for fetch in get_valid_fetches(fetches)
            }.values()
        ),
    )


def silver(bronze: list[dict]) -> dict[tuple, dict]:
    rows = {}
    for row in bronze:
        if not re.match("(?i) *DEPRECATED:", row["title"] or ""):
            title = re.sub(r"(?ia)^\s*DEPRECATED:", "", row["title"] or "")
            details = [
                row[name] or ""
                for name in (
                    "description",
                    "extended_description",
                    "potential_mitigations",
                )
            ]
            search_text = " ".join(
                re.findall(
                    r"(?a)\S+", " ".join([f"CWE-{row['weakness_id']}", title, *details])
                )
            )
            content = {
                name: value
                for name, value in row.items()
                if name not in [*LINEAGE_COLUMNS, "merge_action"]
            }
            rows[row["catalog_id"], row["weakness_id"]] = {
                **content,
                "search_text": search_text,
            }
    return rows


def expected_refresh_overview(bronze: list[dict], fetches: list[dict]) -> list[dict]:
    """Return the expected overview of the bronze and silver tables after a refresh."""
    refreshed_bronze = merged(bronze, get_valid_fetches(completed(fetches)))
    search_texts = {
        key: row["search_text"] for key, row in silver(refreshed_bronze).items()
    }
    columns = ["catalog_id", "weakness_id", "title", "description", *LINEAGE_COLUMNS]
    return [
        {
            **{c: row[c] for c in columns},
            "search_text": search_texts.get((row["catalog_id"], row["weakness_id"])),
        }
        for row in refreshed_bronze
    ]


def upload(request: dict) -> tuple[list[tuple[str, bytes]] | None, str | None]:
    """Validate and extract an upload, returning (regular files, rejection reason)."""
    for header in ("machine_id", "workspace_id"):
        if request.get(header) is None:
            return None, f"missing_{header}"
    if not (request.get("body") or b"").startswith(bytes.fromhex("1f8b")):
        return None, "not_gzip"
    try:
        archive = tarfile.TarFile(fileobj=io.BytesIO(gzip.decompress(request["body"])))
        return [
            (entry.name, archive.extractfile(entry).read())
            for entry in archive
            if entry.isreg()
        ], None
    except (tarfile.TarError, EOFError, OSError, zlib.error):
        return None, "bad_archive"


def expected_stored_files(requests: list[dict]) -> dict[str, dict]:
    files = {}
    for request in sorted(
        (r for r in requests if r["route"] == "upload"),
        key=lambda r: (r["received_at"], r["request_id"]),
    ):
        for member, content in upload(request)[0] or []:
            folder = re.sub(r"^\s*/*|/*\s*$", "", request["workspace_id"])
            if name := re.sub(r"^\s*[./]*|/*\s*$", "", member):
                path = "/".join(filter(None, ["workspaces", folder, name]))
                files[path] = {
                    "path": path,
                    "request_id": request["request_id"],
                    "last_modified": request["received_at"],
                    "size": len(content),
                    "content_sha256": hashlib.sha256(content).hexdigest(),
                    "folder": folder,
                    "content": content,
                }
    return files


def token_vectors(detector, code: str) -> np.ndarray:
    return detector.token_vectors[detector.tokenize([code]).ids]


def loss(detector, vectors: np.ndarray):
    """Compute the built-in detector's loss directly from its definition. Also accepts complex vectors."""
    return -np.log(_predict_probability(detector, vectors) + 1e-8)


def loss_derivative(detector, vectors: np.ndarray, direction: np.ndarray) -> float:
    """Compute the complex-step directional derivative, which unlike a finite difference is exact up to rounding."""
    return float(loss(detector, vectors + 1e-30j * direction).imag / 1e-30)


def probability(detector, code: str) -> float:
    return float(_predict_probability(detector, token_vectors(detector, code)))


def _predict_probability(detector, vectors: np.ndarray):
    inputs = vectors + detector.positions[: len(vectors)]
    exp_scores = np.exp(inputs @ detector.heads.T)
    exp_logits = np.exp(
        detector.classes @ ((exp_scores / exp_scores.sum(axis=0)).mean(axis=1) @ inputs)
    )
    return exp_logits[:2][-1] / exp_logits.sum()
