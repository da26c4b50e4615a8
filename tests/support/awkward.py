"""Generate small versions of all source tables, filled mostly with edge-case values.

All data is synthetic, including the malformed strings and the malicious SQL. Each column is
sampled from a short list, so ties, duplicates and boundary values occur in many combinations.
The scenes are skewed: about a third belong to a single observation.
"""

import random
from pathlib import Path

from swathmart.model import PRODUCTS, product_column
from swathmart.queries.inputs import STANDING_OBSERVATION
from swathmart.queries.loads import PLAN_TYPES
from tests.support.tables import SCHEMAS, make_footprint, write_parquet_tables

IDS = [
    STANDING_OBSERVATION,
    *(f"20{n}" for n in range(240, 270)),
    "",
    "OID_7",
    "8 ",
    "é_%\\",
]

# Boundary values for the load, ISO weeks and job defaults, plus a time in New York's DST gap.
TIMES = [
    *(
        "1970-01-01",
        "1999-12-31 23:54:59.999999",
        "1999-12-31 23:55",
        "2021-01-03 12:00",
    ),
    *("2024-12-29 23:59:59", "2024-12-30", "2025-01-01", "2025-03-09 02:30"),
    *(
        "2025-03-10 04:12:30",
        "2025-03-10 04:12:30.25",
        "2025-03-12 04:12:30",
        "2025-10-01",
    ),
    *(
        "2025-12-01",
        "2026-02-01",
        "2026-02-28 23:55",
        "2026-03-01",
        "2026-06-01",
        "2026-06-24",
    ),
    "2026-06-30",
]
TIME_TEXTS = [
    *(
        "2025-03-09 01:59:00",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-03-09 02:45:00",
    ),
    *("2025-03-09 03:00:00", "2025-03-09 03:00:00.000", "2025-03-09 03:10:00.123456"),
    *("2025-03-09 07:00:00", "2026-01-01 00:00:00", "2026-01-02 10:00:00"),
]
BAD_TIME_TEXTS = [
    *(
        None,
        "",
        "N/A",
        "0000-00-00",
        "0000-00-00 00:00:00",
        "2025-02-30 10:00:00",
        "2025-03-09",
    ),
    *("09-03-2025 10:00:00", "2025-03-09 24:00:00", " 2025-03-09 10:00:00"),
    *("2025-03-09 10:00:00.1234567", "2025-03-09 10:00:00Z"),
]
INTEGER_TEXTS = [
    None,
    "",
    "0",
    "+7",
    "-007",
    " 7",
    "1.5",
    "1e3",
    "٣",
    "32768",
    "9" * 10,
    "9" * 20,
]
STATUSES = [
    *["Completed"] * 9,
    *("COMPLETED", "Completed ", "Not Completed", "Failed", "Bad", "", None),
]
CONFIGS = ["131", "131", " 131", "0131", "148", "", None]
MESSAGES = [
    *[None] * 6,
    "",
    " \t",
    'Disk 1 "full"',
    'DISK  22\n"FULL"',
    "Zeitüberschreitung",
    "9",
]
FOOTPRINTS = [
    make_footprint(10, 10, 12, 12),
    make_footprint(9.5, -0.5, 10, 10),
    make_footprint(179, 60, -179, 65),
    make_footprint(-179, 65, 179, 66),
    make_footprint(163, -67, 165, -65),
    make_footprint(-165, 0, -164.999999, 1),
    make_footprint(170, 88, 180, 90),
    make_footprint(0, 0, 0, 0),
    make_footprint(-90, -40, 90, 40),
    make_footprint(-999, -999, 1, 1),
    make_footprint(10, 10, 12, 12) | {"corner4_lon": 10, "corner3_lon": 12},
    make_footprint(10, 10, 12, 12) | {"corner2_lat": None},
    {},
]
SITES = [
    (11, 11),
    (10, 10),
    (12, 11.5),
    (11, 11.75),
    (0, 0),
    (-180, 62),
    (179.5, 65),
    (200, 95),
]
WKT_POLYGONS = [
    *(
        None,
        "",
        "POLYGON EMPTY",
        "POLYGON((0 0,1 0,1",
        "POLYGON((1 2))",
        "POLYGON((0 0,1 1,0 0))",
    ),
    *("POLYGON((0 0,1 0,1 1,0 0))", "POLYGON ( ( 0 0 , 2  0, 2 2 ,0.0 -0.00 ) )"),
    *("POLYGON((0 0,1 0,1 1,0 1))", "POLYGON((179 0,-179 0,-179 1,179 0))"),
    *("POLYGON((90.1 0,-89.9 0,0 1,90.1 0))", "POLYGON((1e3 0,1 0,1 1,1e3 0))"),
    *("POLYGON((176 -1,-176 -1,-176 3,176 3,176 -1))", "POLYGON((0 0,999 0,1 1,0 0))"),
    f"POLYGON((0 0,{'0.5 0.5,' * 5000}0 0))",
]
BOUNDING_BOXES = [
    *(None, "", "{}", "[]", "null", '{"south": 0, "north"'),
    *['{"south": 0, "north": 1, "west": 0.0, "east": 1e0, "more": []}'] * 4,
    '{"south": "0", "north": 1, "west": 0, "east": 1}',
    '{"south": null, "north": 1, "west": 0, "east": 1}',
    '{"south": 0, "north": 1, "west": 0, "east": 1} and more',
]
LLM_RESPONSES = [
    *(None, "", "```sql\n```", "\N{IDEOGRAPHIC SPACE}select 1\xa0", "CANNOT_ANSWER"),
    *(
        "SELECT 'Cannot_Answer'",
        "```SQL\nSELECT 1```",
        "WITH a AS (SELECT 1) SELECT * FROM a",
    ),
    *(
        "select 1; DROP TABLE x; insert into y",
        "SELECT last_update, éupdate FROM Public.RC_Cache",
    ),
    *(
        "SELECT valid_from x FROM b JOIN\tA join b",
        "SELECT * FROM from join public.public.t",
    ),
    "SELECT * FROM analytic_table a JOIN public.analytic_table b",
]
FILTER_TEXTS = {
    "cmd_start": [
        "2025-01-01",
        "2025-03-09T02:30",
        "2025-03-10 04:12:30",
        "2025-02-30",
        "today",
    ],
    "cmd_end": ["2025-03-10", "2025-03-10T04:12:30", "2026-06-30T23:59", "soon"],
    "ob_id": [
        *(STANDING_OBSERVATION, " 2025* ", "202_1", "%9", "2025*250"),
        *("*\\_\\%\\\\", " ", "2\\"),
    ],
    "session_id": ["*"],
    "rc_id": ["131", " 148 ", "131' OR '1'='1"],
    "l0_status": [" COMPLETED", "not completed", "complete*"],
    "cycle_no": [" 1", "+02", "one", "1.0", "9" * 10],
    "wo_id": ["MW2*", "mw*", "*", "\\MW2_", "MW*1", "M*W*"],
}


def write_empty_tables(folder: Path) -> str:
    return write_parquet_tables(folder, **dict.fromkeys(SCHEMAS, ()))


def write_tables(folder: Path, seed: int = 7) -> str:
    return write_parquet_tables(folder, **_RandomDataGenerator(seed).tables())


class _RandomDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        previous, current = self.catalogues()
        refobs_ids = [None, "oid_unknown", *IDS, *(f"oid_{obs_id}" for obs_id in IDS)]
        session_ids = [
            None,
            "ssid_0",
            "ssid_20251",
            "ssid-20252",
            "SSID_20253",
            "ssid_2025",
        ]
        return {
            "cop_observation": current,
            "cop_observation_prev": previous,
            "scene": self.scenes(),
            "session_observation": self.rows(
                90,
                sess_id=session_ids,
                refobs_id=refobs_ids + [STANDING_OBSERVATION] * 40,
            ),
            "observation_plan": self.plans(refobs_ids),
            "product_run": self.runs(),
            "cop_imaging_details": self.numbered(
                150,
                refobs_id=refobs_ids[1:],
                geometry_wkt=WKT_POLYGONS,
                bounds_json=BOUNDING_BOXES,
            ),
            "corner_reflector": [
                {"id": n, "cr_name": f"site {n % 9}", "longitude": lon, "latitude": lat}
                | self.row(refobs_id=refobs_ids[1:])
                for n, (lon, lat) in enumerate(SITES * 5)
            ],
            "sql_request": self.requests(),
            "processed_files": self.numbered(
                15,
                valid_from_ref_datetime=[None, *TIMES],
                valid_until_ref_datetime=[None, *TIMES],
                processed_at=TIMES[:3],
            ),
            "etl_runs": self.run_log(),
            "search_request": self.searches(),
        }

    def row(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def rows(self, size: int, **choices: list) -> list[dict]:
        return [self.row(**choices) for _ in range(size)]

    def numbered(self, size: int, key: str = "id", **choices: list) -> list[dict]:
        return [{key: n, **row} for n, row in enumerate(self.rows(size, **choices))]

    def catalogues(self) -> tuple[list[dict], list[dict]]:
        id_variants = (
            [f"oid_{obs_id}" for obs_id in IDS]
            + IDS[:9]
            + [f"oid_oid_{obs_id}" for obs_id in IDS[:4]]
        )
        choices = {
            "file_id": list(range(17)),
            "ref_start_datetime": [None, *TIMES],
            "cmd_ssar_start_datetime": [None, *TIMES],
            "cmd_ssar_end_datetime": [None, *TIMES],
            "ssar_config_id": CONFIGS,
            "datatake_id": [None, None, "", *(f"dt{n}" for n in range(25))],
            "lob_status": STATUSES,
            "num_scenes": [None, 0, 3, 5],
            "dumping_orbit": [None, 1],
            "modified_date": TIMES[-7:-2],
        }
        previous, current = [], []
        for row, refobs_id in zip(
            self.numbered(len(id_variants), **choices), id_variants, strict=True
        ):
            old_row = row | {"refobs_id": refobs_id}
            if row["id"] == 0:
                old_row["cmd_ssar_start_datetime"] = "2025-03-10 04:12:30"
            changed_columns = self.sample(
                sorted(choices), self.choice([0, 0, 1, 5]) if row["id"] else 0
            )
            new_row = old_row | self.row(
                **{name: choices[name] for name in changed_columns}
            )
            previous += [old_row] if row["id"] % 7 != 3 else []
            current += [new_row] if row["id"] % 11 != 5 else []
        return previous, current

    def scenes(self) -> list[dict]:
        product_choices = {
            "flag": [None, 0, 1, 1],
            "workorder_id": [None] * 20 + [f"WO{n}" for n in range(60)],
            "gen_status": STATUSES,
            "lgen_status": [None, None, "Completed", "FAILED"],
            "error_msg": MESSAGES,
            "lerror_msg": MESSAGES + ["a", "b", "c"],
        }
        rows = self.numbered(
            400,
            observation_id=IDS[:-8]
            + IDS[-4:]
            + ["unknown"]
            + [STANDING_OBSERVATION] * 15,
            parsed_at=TIMES[6:],
            track=[None, 1, 1, 2, 90],
            frame=[None, -1, 1, 2, 2, 5, 1000, 1001, 4095, 4096, 9000, 2**31 - 1],
            cycle_number=[None, 1, 2, 5],
            master_wid=[None, "MW2", "MW21", "MW21", "mw21", "MW1"],
            scene_no=[None, "a"],
            crid_id=[None, "P1"],
            scene_center_lat=[None, -999, -90, -0.5, 0, 2.999999, 3, 90],
            scene_center_lon=[None, -180, -177, -0.000001, 0, 177, 180, 180.000001],
            scene_start_time=[None, *TIMES],
            scene_end_time=[None, *TIMES[6:11]],
            gen_time=[None, *TIMES[5:12]],
            **{
                product_column(product, field): values
                for product in PRODUCTS
                for field, values in product_choices.items()
            },
        )
        return [row | self.choice(FOOTPRINTS) for row in rows]

    def plans(self, refobs_ids: list) -> list[dict]:
        choices = {
            name: TIME_TEXTS + BAD_TIME_TEXTS if "datetime" in name else INTEGER_TEXTS
            for name in PLAN_TYPES
        }
        choices |= {
            "refobs_id": refobs_ids,
            "ssar_config_id": CONFIGS,
            "obs_type": [None, "0000-00-00 or so", " 0000-00-00"],
            "introduced_in": [None, "v10", "v9"],
        }
        rows = self.rows(150, **choices)
        return rows + rows[:10]

    def runs(self) -> list[dict]:
        rows = self.rows(
            400,
            workorder_id=[None, *(f"WO{n}" for n in range(40, 80))],
            revision_number=[0, 0, 1, 2, 2**31 - 1],
            status=[None, 0, 0, 3, -1],
            start_time=TIME_TEXTS * 3 + BAD_TIME_TEXTS,
            end_time=TIME_TEXTS * 3 + BAD_TIME_TEXTS,
            prod_start_time=TIME_TEXTS + BAD_TIME_TEXTS,
            prod_end_time=TIME_TEXTS + BAD_TIME_TEXTS,
            nodename=[None, *["busy"] * 15, *(f"node{n}" for n in range(30))],
            prod_name=[None, "RSLC", "GCOV"],
            message=MESSAGES,
        )
        return rows + rows[:40]

    def requests(self) -> list[dict]:
        questions = [None, " ", "How many?", " How many? ", "Which?", "When?"]
        rows = self.numbered(
            80, "request_id", asked_at=TIMES, question=questions, raw_sql=LLM_RESPONSES
        )
        return rows + rows[::3]

    def run_log(self) -> list[dict]:
        timestamps = [None, *TIMES[6:9]]
        time_choices = dict.fromkeys(
            ("start_time", "end_time", "last_processed_time"), timestamps
        )
        rows = self.rows(
            12, status=[None, "SUCCESS", "SUCCESS", "success", "FAILED"], **time_choices
        )
        rows.append({"status": "SUCCESS", "last_processed_time": "2026-03-01"})
        rows.append({"status": "SUCCESS", "start_time": "2025-03-08 21:00:00.9"})
        return [{"id": (n - 3) * 30_000, **row} for n, row in enumerate(rows)]

    def searches(self) -> list[dict]:
        single_filters = [
            {name: text}
            for name, texts in FILTER_TEXTS.items()
            for text in ["", *texts]
        ]
        filter_pairs = [
            self.choice(single_filters) | self.choice(single_filters) for _ in range(25)
        ]
        page_numbers = [None, -1, 1, 1, 2, 3, 30, 2**31 - 1]
        return [
            {"request_id": n, "page_no": self.choice(page_numbers), **filters}
            for n, filters in enumerate(single_filters + filter_pairs)
        ]
