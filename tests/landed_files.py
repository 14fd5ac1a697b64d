"""Helpers that write small CSV files to a landing zone. All names and addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

from spokehouse.entities import ENTITIES

INITIAL_RECORDS = {
    "orders": ["1,7,4,2024-05-01,2024-05-03,NULL,1,1"],
    "order_items": ["1,1,3,2,10.0,0.5", "2,1,3,1,100.0,0"],
    "products": ['3,"Frame 29"", steel",1,1,2024,10.0'],
    "customers": ["7,Ann,Lee,ann@shop.example,NULL,Town,NY,00501"],
}


def write_landing_file(
    landing_dir: Path,
    entity: str,
    file_name: str,
    *records: str,
    header: str | None = None,
) -> Path:
    path = landing_dir / entity / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "\r\n".join(
            [header or ",".join(ENTITIES[entity].columns), *records, ""]
        ).encode()
    )
    return path


def deliver_opening_files(landing_dir: Path) -> None:
    for entity in ENTITIES:
        write_landing_file(
            landing_dir, entity, f"{entity}.csv", *INITIAL_RECORDS.get(entity, [])
        )
