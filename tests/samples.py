"""Builders for small test catalogs, fetches and requests. All data is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np

from tests.support import at, make_tarball, make_zip

START = at("2026-02-23T00:00:00")


def weakness(
    weakness_id: str,
    modified: str = "2024-01-01",
    text: str = "text",
    title: str = "Title",
) -> str:
    date_xml = f"<Modification_Date>{modified}</Modification_Date>"
    history_xml = (
        f"<Content_History><Modification>{date_xml}</Modification></Content_History>"
    )
    return f'<Weakness ID="{weakness_id}" Name="{title}"><Description>{text}</Description>{history_xml}</Weakness>'


def catalog(*weaknesses: str) -> str:
    return f'<Weakness_Catalog xmlns="urn:test"><Weaknesses>{"".join(weaknesses)}</Weaknesses></Weakness_Catalog>'


def make_fetch(
    fetch_id: int, etag: str | None, xml: str | bytes | None = None, **overrides
) -> dict:
    """Build a fetch record for catalog 1, timestamped ``fetch_id`` minutes after ``START``."""
    return {
        "fetch_id": fetch_id,
        "catalog_id": 1,
        "fetched_at": START + timedelta(minutes=fetch_id),
        "trigger_type": "timer",
        "etag": etag,
        "payload": make_zip(
            ("cwec_latest.xml", catalog(weakness("1")) if xml is None else xml)
        ),
        **overrides,
    }


def generate_fetch_history(seed: int, num_fetches: int) -> list[dict]:
    """Generate random fetch records for three catalogs.

    ETags, IDs, dates and timestamps have low cardinality so that every kind of duplicate occurs.
    """
    rng = random.Random(seed)
    history = []
    for fetch_id in range(num_fetches):
        ids = rng.sample("12345", rng.randint(3, 5))
        xml = catalog(
            *(
                weakness(
                    i,
                    rng.choice(["2024-01-01"] * 4 + ["2023-01-01", ""]),
                    f"poll {fetch_id}",
                )
                for i in ids
            )
        )
        fault = rng.choice(
            [{}] * 6
            + [
                {"payload": b"junk"},
                {"error_type": "Timeout"},
                {"payload": make_zip(("a.xml", "<"))},
            ]
        )
        overrides = {
            "catalog_id": rng.choice([1, 1, 1, 2, 3]),
            "force_flag": rng.choice([None, None, "y"]),
            **fault,
        }
        history.append(
            make_fetch(
                fetch_id,
                rng.choice("abc"),
                xml,
                fetched_at=START.replace(hour=rng.randrange(8)),
                **overrides,
            )
        )
    return history


def make_request(request_id: int, route: str, **overrides) -> dict:
    """Build an editor request with all headers set, timestamped ``request_id`` minutes after ``START``."""
    headers = {
        "machine_id": "m",
        "workspace_id": "w",
        "file_name": "a.js",
        "catalog_id": 1,
    }
    return {
        "request_id": request_id,
        "received_at": START + timedelta(minutes=request_id),
        "route": route,
        **headers,
        **overrides,
    }


def upload(request_id: int, *members: tuple, **overrides) -> dict:
    return make_request(
        request_id, "upload", **{"body": make_tarball(*members), **overrides}
    )


def make_word_weights(**vectors: list[float]) -> list[dict]:
    return [
        {"weight_kind": "word", "weight_name": word, "weights": list(map(float, v))}
        for word, v in vectors.items()
    ]


def make_detector_weights(num_positions: int = 12, classes: int = 2) -> list[dict]:
    """Generate random four-dimensional weight vectors for a detector."""
    tokens = [
        "<s>",
        "</s>",
        "<unk>",
        "<pad>",
        "<mask>",
        "eval",
        "ev",
        "span",
        "amp",
        "a",
        "ab",
        "##b",
        "##c",
        "##Input",
        "(",
        ")",
    ]
    names_by_kind = {
        "token": tokens,
        "position": range(num_positions),
        "head": range(2),
        "class": range(classes),
    }
    rng = np.random.default_rng(7)
    return [
        {
            "weight_kind": kind,
            "weight_name": str(name),
            "weights": rng.normal(size=4).tolist(),
        }
        for kind, names in names_by_kind.items()
        for name in names
    ]


def count_messages(messages: list[dict], max_tokens: int, temperature: float) -> str:
    """Stub a language model by responding with the message count."""
    return f"{len(messages)} messages"
