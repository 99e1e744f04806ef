"""A small source dataset in which nearly every value is an edge case. All names, emails and files are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product
from random import Random

# Midnights, quarter and year boundaries, the bounds of the reporting range, and a timestamp in the
# daylight saving gap of the test session's time zone.
TIMES = (
    "2011-12-31 12:00:00",
    "2015-12-31 00:00:00",
    "2016-02-06 09:00:00",
    "2016-07-01 00:00:00",
    "2016-12-31 23:00:00",
    "2017-01-01 00:00:00",
    "2017-01-01 01:15:00",
    "2017-01-02 00:00:00",
    "2017-04-01 00:00:00",
    "2017-09-30 00:00:00",
    "2017-10-01 02:30:00",
    "2018-04-30 18:00:00",
    "2018-06-30 00:00:00",
    "2018-07-01 00:00:00",
    "2018-07-01 07:00:00",
)
MAYBE_TIMES = (*TIMES, None)

ADDRESSES = (
    "ada@unihome.example",
    "Ada@unihome.example",
    "ADA@UNIHOME.EXAMPLE",
    "bo@unihome.example",
    "bo@unihome.example ",
    "cy@student.unihome.example",
    "di@unihome.example",
    "ed@unihome.example",
    "Ilvara.Teskow@unihome.example",
    "flo@homehealth.example",
    "gus@far.example",
    " \t",
    "",
    None,
)
DEPARTMENTS = (
    "Botany\t",
    " ÉTUDES ROMANES",
    "etudes romanes",
    "Polymer Clinic",
    "none",
    "btany",
    "Dance",
    "",
    None,
)
RESEARCH_CODES = ("060401", "060101", "1503", "1301", " 11", None)
PROJECT_IDS = (
    *(f"p{number}" for number in range(40)),
    "7c1e5a90d3b24f68a1c07e93b5d2f846",
)
PRODUCT_CODES = (1, 4, 10, 23, 24, 7, None)
SIZES = ("10.00", "12.70", "0.00", "-3.33", "400000.01", None)

RULES = (
    ("department_alias", "botany", "FoS"),
    ("department_alias", "études romanes", "FoA"),
    ("department_alias", "none", "Unknown"),
    ("department_contains", "clinic", "MDHS"),
    ("department_contains", "polymer", "MSE"),
    ("department_band", "000", "Other"),
    ("department_band", "400", "MSE"),
    ("department_band", "460", "MGSE"),
    ("department_band", "500", "MDHS"),
    ("department_band", "600", "FoS"),
    ("department_band", "780", "MDHS"),
    ("department_band", "900", "Other"),
    ("research_prefix", "11", "MDHS"),
    ("research_prefix", "0604", "MDHS"),
    ("research_prefix", "06", "MSE"),
    ("research_prefix", "13", "MGSE"),
    ("login_override", "guest01", "MDHS"),
    ("login_override", "ada", "VAS"),
    ("known_cell", "cloud!home1", "home"),
    ("known_cell", "cloud!gone", "away"),
    ("known_product", "Disk", "market"),
)
CATALOGUE = (
    ("1", "Fast", "0.01"),
    ("4", "Disk", "2.50"),
    ("24", "disk", None),
    ("7", "Old", "9.00"),
)
LOOKUPS = [
    (lookup_id, *entry)
    for lookup_id, entry in enumerate(
        [*RULES, *(("product", *entry) for entry in CATALOGUE)], start=1
    )
]

DIRECTORY = [
    (5, "ada@unihome.example", ["6100"], ["Ada Later"]),
    (
        1,
        "ADA@unihome.example",
        ["TBA", None, "460H", "5100", "5200"],
        [None, "Ada First"],
    ),
    (2, "bo@unihome.example", ["0990", "7801", "9100", "4000"], None),
    (3, "cy@student.unihome.example", ["51"], ["Cy"]),
    (4, "di@unihome.example", ["6000", "4100", "9990"], []),
    (6, "flo@homehealth.example", ["5000"], ["Flo"]),
    (7, None, ["5000"], ["Nobody"]),
    (8, "bo@unihome.example", None, ["Bo"]),
]

# The files below are synthetic, and several are deliberately malformed.
ERROR_PAGE = "<html><body>502 upstream error</body></html>"
ROSTERS = (
    '\ufeff# list\r\nusername,email,full_name,department\r\n"ada","ada@unihome.example","Ada","Dance"\r\n'
    '"bo ",bo@unihome.example,"Bo ""B"", Jr",\tBotany ,extra\r\n\r\n#"cy",x\r\n"",ed@unihome.example\r\ngus\r\n',
    "username,email,full_name,department\nada,gus@far.example,Early,\nada,Ada@unihome.example,Åda,none\ncy,,Cy,btany",
    "",
    None,
)
USAGE = (
    "\ufeff# mins\nAccount|Login|Used\nproj1||180\n proj1|ada|90\n proj1|bo |90\r\ncomp1|gus|59\nComp2|gus|61|extra\n"
    "proj2|guest01|7\nproj2|ada|n/a\nproj2|ada\nproj2|ada|-4\nproj2|ada|1234567890123456\next1|Ada|5\next1|Ada|5",
    "\nAccount,Login,Used\nproj3,cy,000120\nproj|3,ada,1\n,bo,2\n",
    None,
)
JOB_COUNTS = (
    "# Cluster\n  c proj1 0 10 1%\n\tc\tproj1\t0\t5\r\n \t\nc ext1 0 7\nc proj2 0 n/a\nc proj3\n # c",
    None,
)
CAPACITY_RETURN = (
    "2017-01-01,home,999\n2017-01-01,home,10\r\n2017-01-01,home,10\n2017-02-30,co,1\n2017-01-02,loan,1\n"
    "2017-01-02,co,\n2017-01-02, co,4\n2017-01-02,co,4,\n\n2018-06-30,national,7\n2018-07-01,national,7"
)
METRIC_CSV = (
    "cell.home1.capacity_768,2018-05-31 06:00:00,0.0\r\ncell.home1.capacity_768,2018-05-31 05:59:59,1\r\n\r\n"
    "cell.private.capacity_768,2018-07-01 06:00:00,-2.5\ncell.home2.capacity_768,2018-06-01 00:00:00,\n"
    "cell.home2.capacity_768,2018-06-31 00:00:00,3\ncell.home2.capacity_768,2018-06-02 00:00:00,NaN\n"
    "cell.home2.capacity_4096,2017-10-01 02:30:00,3"
)


def _build_metrics_json(*points: list) -> str:
    return json.dumps(
        [
            {"target": "cell.home2.capacity_768", "datapoints": []},
            {"target": "cell.home1.capacity_768", "datapoints": points},
            {"target": "cell.private.capacity_768", "datapoints": [[None, 1520000000]]},
            {"target": None, "datapoints": [[1, 1520000000]]},
        ]
    )


def _build_outage_entry(service: str | None, *outages: tuple) -> dict:
    return {
        "service": service,
        "outages": [
            dict(zip(("start", "end", "planned"), outage)) for outage in outages
        ],
    }


def _build_saved_files() -> list[tuple]:
    new_year_ms, hour_ms = 1514764800000, 3600000
    outages = json.dumps(
        [
            _build_outage_entry(
                "compute",
                (new_year_ms - hour_ms, new_year_ms + 30 * hour_ms, True),
                (new_year_ms + hour_ms, new_year_ms, None),
            ),
            _build_outage_entry(
                "compute",
                (new_year_ms, new_year_ms, False),
                (new_year_ms, None, False),
                (0, 1498888800000, False),
            ),
            _build_outage_entry(
                "volumes",
                (1498888800000, 1498888800001, False),
                (1530424800001, 1530000000000, True),
            ),
            _build_outage_entry("idle"),
            _build_outage_entry(None, (new_year_ms, new_year_ms + hour_ms, False)),
        ]
    )
    uptimes = json.dumps(
        [
            {
                "service": "a",
                "national": 99.5,
                "target": 98,
                "cells": [{"name": "x", "uptime": 97.05}, {"name": "y"}],
            },
            {"service": "b", "national": None, "target": None, "cells": []},
        ]
    )
    metrics = _build_metrics_json(
        [None, 1498888800],
        [0.0, 1520000000],
        ["null", 1520000060],
        [5, 1520000000],
        [9, 1498888799],
    )
    overlapping_metrics = _build_metrics_json([None, 1520000000], [7, 1498888799])
    bodies_by_kind = {
        "roster": ROSTERS,
        "usage": USAGE,
        "job_counts": JOB_COUNTS,
        "capacity_csv": (CAPACITY_RETURN, CAPACITY_RETURN, ERROR_PAGE, None),
        "metric_csv": (METRIC_CSV, METRIC_CSV, ERROR_PAGE, None),
        "metric_json": (
            metrics,
            overlapping_metrics,
            metrics[:-9],
            metrics + "]",
            _build_metrics_json([1]),
            "[]",
            None,
        ),
        "outage_json": (outages, outages, outages[:-1], ERROR_PAGE),
        "uptime_json": (
            uptimes,
            uptimes[1:-1],
            '[{"service": "c", "target": 101.5}]',
            "[]",
            None,
        ),
    }
    files = [
        (kind, "2018Q1", "2018-04-01", body)
        for kind in bodies_by_kind
        for body in bodies_by_kind[kind]
    ]
    files += [
        ("usage", "2017Q4", "2018-01-01", USAGE[0]),
        ("job_counts", "2017Q3", "2017-10-01", None),
        (
            "metric_json",
            "2018Q1",
            "2018-03-01",
            _build_metrics_json([1, 1520000000], [2, 1520000060]),
        ),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files, start=1)]


def build_edge_case_tables() -> dict[str, list]:
    """Generate deterministic edge-case rows for every source table."""
    rng = Random(7)

    def with_random_values(rows: Sequence[dict], **choices: Sequence) -> list[dict]:
        return [
            row | {name: rng.choice(values) for name, values in choices.items()}
            for row in rows
        ]

    def build_id_rows(count: int, id_column: str = "id") -> list[dict]:
        return [{id_column: row_id} for row_id in range(1, count + 1)]

    lifetimes = enumerate(product(TIMES, MAYBE_TIMES, (True, False)))
    collection_ids = (*range(1, 13), 99, None)
    readings = with_random_values(
        [{}] * 600,
        collection_id=collection_ids,
        product_code=PRODUCT_CODES,
        extraction_date=MAYBE_TIMES,
        allocated_capacity=SIZES,
        used_capacity=SIZES,
    )
    # Add one gauge with constant usage and one with rapidly decreasing usage.
    readings += [(20, 1, time, None, "0.10") for time in TIMES[9:13]]
    readings += [
        (20, 4, time, "50.00", used)
        for time, used in zip(TIMES[9:13], ("40.00", "39.00", "9.00", "1.00"))
    ]
    jobs = with_random_values(
        build_id_rows(400, "job_id"),
        user_id=(*range(1, 61), 99, None),
        project_id=("pHome1", "PHOME1", "pCol2", "pAway3", None),
        job_date=(
            "2011-12-31",
            "2012-01-01",
            "2017-12-31",
            "2018-01-01",
            "2018-07-01",
            "2018-07-02",
            None,
        ),
        cpu_usage=(59, 60, 3599, None),
        mem=(1, 2048, None),
        vmem=(4096, None),
    )
    names = (" Pat\t", "Lee", "", None)

    def build_custodians(count: int) -> list[dict] | None:
        email_choices = {
            "email_address": ADDRESSES,
            "business_email_address": ADDRESSES,
        }
        return (
            with_random_values(
                [{}] * count,
                role_code=(293, 293, 294),
                first_name=names,
                last_name=names,
                **email_choices,
            )
            or None
        )

    tables = {
        "instances": with_random_values(
            [
                dict(
                    zip(
                        ("id", "created", "deleted", "active"),
                        (f"m{number}", *lifetime),
                    )
                )
                for number, lifetime in lifetimes
            ],
            project_id=(*PROJECT_IDS, "purged", None),
            created_by=(*range(1, 61), 99, None),
            cell_name=(
                "cloud!home1",
                "cloud!private",
                "cloud!Home1",
                "cloud!west",
                "",
                None,
            ),
            availability_zone=("HOME-1", "west", None),
            vcpus=(0, 1, 2, 32, None),
        ),
        "projects": with_random_values(
            [{"id": project_id} for project_id in PROJECT_IDS],
            display_name=(
                "GEO-1",
                "geoPN",
                "geology",
                "Atlas of Informatics",
                "PT-9",
                None,
            ),
            description=('says "hi",\n\ttwice', "", None),
            organisation=(
                "Homevale",
                "Homevale",
                "UNIVERSITY OF HOMEVALE ",
                "unihome.example",
                "Far Institute",
                None,
            ),
            personal=(False, False, False, False, True, None),
            enabled=(True, False, None),
            quota_instances=(1, 5, 5, 5, 0, None),
            quota_vcpus=(-1, 0, 4, 40, None),
            extra=(
                '{"allocation_id": 2}',
                '{"allocation_id": "003"}',
                '{"allocation_id": "99999999999999999999"}',
                '{"allocation_id": 4.5}',
                '{"notes": {"allocation_id": 5}}',
                '{"allocation_id": 6, "cut',
                '[{"allocation_id": 7}]',
                None,
            ),
            assigned_faculty=(
                "MDHS",
                "FoS",
                "Other",
                "External",
                "mdhs",
                "MSE ",
                "",
                None,
                None,
                None,
                None,
            ),
        ),
        "allocation_requests": with_random_values(
            build_id_rows(160),
            parent_request_id=(None, None, None, 1),
            project_id=(*PROJECT_IDS[4:], "purged", "", None),
            project_name=("Alpha", "Beta, phase 2", None),
            chief_investigator=ADDRESSES,
            contact_email=ADDRESSES,
            **{f"field_of_research_{slot}": RESEARCH_CODES for slot in (1, 2, 3)},
            **{f"for_percentage_{slot}": (0, 40, 40, 90, None) for slot in (1, 2, 3)},
            cores=(2, 64, None),
            submit_date=("2016-01-01", None),
            end_date=("2018-01-01", "2019-01-01", None),
            modified_time=(*TIMES[1:3], *TIMES[5:7], TIMES[-2], None, None),
        ),
        "user_accounts": with_random_values(
            build_id_rows(60),
            service=("cloud", "hpc"),
            email=ADDRESSES,
            default_project=(*PROJECT_IDS[2:20], None),
            username=("guest01", "Ada", None),
            first_name=names,
            last_name=names,
            department=DEPARTMENTS,
        ),
        "directory_entries": DIRECTORY,
        "storage_collections": with_random_values(
            [
                row | {"custodians": build_custodians(row["id"] % 4)}
                for row in build_id_rows(12)
            ],
            name=names,
        ),
        "storage_requests": with_random_values(
            build_id_rows(11),
            collection_id=collection_ids,
            institution_code=(2, 2, 2, 3, None),
            faculty_code=(1, 7, 11, 11, 12, None),
        ),
        "storage_ledger": with_random_values(
            build_id_rows(250),
            application_id=collection_ids,
            collection_id=collection_ids,
            product_code=PRODUCT_CODES,
            size_gb=SIZES,
            creation_date=MAYBE_TIMES,
            last_modified=MAYBE_TIMES,
        ),
        "storage_readings": readings + readings[:40],
        "hpc_jobs": jobs + jobs[:40] + with_random_values(jobs[:5], mem=(7,)),
        "saved_files": _build_saved_files(),
        "site_lookups": LOOKUPS,
    }
    instances = tables["instances"]
    drifted_rows = with_random_values(
        instances[1::4],
        deleted=MAYBE_TIMES,
        cell_name=("cloud!home1", "", None),
        vcpus=(1, None),
    )
    replica_only_rows = [
        instance | {"id": instance["id"].upper()} for instance in instances[2::40]
    ]
    return tables | {
        "instances_replica": [*instances[::2], *drifted_rows, *replica_only_rows]
    }
