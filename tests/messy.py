"""Small synthetic dataset covering all input tables, with deliberate data quality issues."""

import random
from pathlib import Path

from emberline import schemas
from emberline.vocabulary import (
    COMPANY_SIZES,
    INTERVENTION_TYPES,
    STATUS_LABELS,
    WORK_MODES,
)
from tests import rows

ROLES = [
    "DevOps",
    "Software Engineer",
    "Data Scientist",
    'Lead, "Tier" 2',
    "devops",
    "All roles",
]
COMPANY_IDS = [f"ORG-{number}" for number in range(30)] + ["org-1", "ORG-1 "]
MONTHS = [f"2025-{m:02d}" for m in range(5, 13)] + [
    f"2026-{m:02d}" for m in range(1, 9)
]
MALFORMED_MONTHS = ["2026-1", "2026-13", "2026-01 ", "2026-01\n", "open", ""]
EDGE_CASE_FIELDS = ["1", "NA", "", " 1 ", "1,5", "inf", "1e0", "1d"]
COUNTRIES = ["Valdoria", "Valdoria", "Marenza", "VALDORIA", "Ülmavia"]


class _MessyDataGenerator(random.Random):
    def mostly(self, common_values: list, rare_values: list):
        return self.choice(common_values if self.random() < 0.88 else rare_values)

    def with_gaps(self, row: dict, *non_null_columns: str) -> dict:
        return row | {
            name: None
            for name in row
            if name not in non_null_columns and self.random() <= 0.04
        }

    def employer(self) -> str:
        return self.choice(
            ["ORG-0", self.choice(COMPANY_IDS), self.mostly(COMPANY_IDS, ["ORG-X"])]
        )

    def answers(self) -> dict:
        numeric_answers = {
            name: self.randrange(10, 100) / 10 for name in schemas.NUMERIC_ANSWERS
        }
        return rows.answers(**numeric_answers) | {
            "experience_years": self.choice(
                [-1.0, -0.01, 0.0, 2.0, 2.5, 5.0, 8.0, 8.5]
            ),
            "job_role": self.mostly(ROLES[:3], [*ROLES, ""]),
            "company_size": self.mostly(list(COMPANY_SIZES), ["large", "Large ", ""]),
            "work_mode": self.mostly(list(WORK_MODES), ["remote", "All"]),
            "burnout_level": self.mostly(
                ["Low", "Moderate", "High"], ["low", "Severe"]
            ),
        }

    def company(self, company_id: str) -> dict:
        record = rows.company(
            company_id,
            company_alias=self.mostly(
                [f"Alias {company_id}"], ["Shared", ' A "quoted", name ']
            ),
            company_size=self.mostly([*COMPANY_SIZES, "Large"], ["LARGE", "MNC"]),
            supported_roles="|".join(self.choices([*ROLES, ""], k=6)),
            country=self.choice(COUNTRIES),
            city=self.choice(["Norton", "Süd"]),
        )
        return self.with_gaps(record, "company_id", "company_size")

    def intervention(self, intervention_number: int) -> dict:
        return rows.intervention(
            f"INT-{intervention_number}",
            self.employer(),
            intervention_type=self.mostly(
                list(INTERVENTION_TYPES), ["Control de horas extra"]
            ),
            start_month=self.mostly(MONTHS, MALFORMED_MONTHS),
            end_month=self.mostly(MONTHS, MALFORMED_MONTHS),
            target_role=self.choice(ROLES),
            target_work_mode=self.choice([*WORK_MODES, "All"]),
            status=self.mostly(list(STATUS_LABELS), ["active", "Activa"]),
            monthly_cost=self.choice([-450.5, 0.0, 1234.25, 9000.0]),
            coverage_percent=self.choice([0.0, 1.0, 45.0, 70.0, 100.0, 140.0]),
            expected_impact=self.choice([-0.1, 0.05, 0.2]),
        )

    def change(self, change_id: int) -> dict:
        intervention_number = self.choice([0, self.randrange(90)])
        day = self.randrange(6)
        if self.random() < 0.2:
            return rows.make_delete_event(change_id, f"INT-{intervention_number}", day)
        payload = self.with_gaps(
            self.intervention(intervention_number), "intervention_id"
        )
        return rows.change(change_id, "", day) | payload

    def submission(self, submission_id: int) -> dict:
        day = self.randrange(80) / 2
        record = rows.submission(
            submission_id, self.choice([0, self.randrange(700)]), day
        )
        record["received_at"] = rows.day_offset(
            day + self.mostly([0], [-1, 1, 1.0001, 30])
        )
        return record | self.with_gaps(self.answers() | {"company_id": self.employer()})

    def page(self, page_id: int) -> dict:
        records = [self.company(self.mostly(COMPANY_IDS, ["NEW"])) for _ in range(2)]
        records[0] |= self.mostly(
            [{}], [{"latitude": "1.5"}, {"company_id": None}, {"x": [1]}]
        )
        records[1].pop(self.choice(schemas.COMPANIES.names))
        bad_bodies = [
            None,
            "",
            "[]",
            "{}",
            "[1]",
            "[null]",
            '[{"a": 1',
            "Bad gateway",
            records[1:],
        ]
        return rows.page(
            page_id,
            self.choice([records, records, self.choice(bad_bodies)]),
            page_id % 3,
        )

    def export(self, file_id: int) -> list[dict]:
        header = self.sample(schemas.ANSWERS.names, self.choice([25, 25, 25, 24]))
        header += self.choice([[], ["note"], ["age", ""]])
        records = [header]
        for _ in range(self.randrange(25)):
            answers = self.answers()
            fields = [str(answers.get(name, "x")).replace('"', '""') for name in header]
            fields[self.randrange(24)] = self.choice(EDGE_CASE_FIELDS)
            records.append(
                self.mostly([fields], [fields[1:], [*fields, "1"], header, []])
            )
        quoted = [
            [f'"{field}"' if "," in field else field for field in record]
            for record in records
        ]
        lines = [
            ",".join(record) + self.mostly([""], ["", "", '"']) for record in quoted
        ]
        return [
            {"file_id": file_id, "line_no": 2 * index + 3, "line_text": line}
            for index, line in enumerate(lines)
        ]

    def saved_view(self, view_id: int) -> dict:
        filter_options = [
            COMPANY_SIZES,
            ROLES,
            WORK_MODES,
            COUNTRIES,
            ["Low", "High"],
            STATUS_LABELS,
        ]
        filters = (
            self.choice([None, None, [], self.choices([*o, None], k=3)])
            for o in filter_options
        )
        return dict(
            zip(schemas.SAVED_VIEWS.names, [view_id, None, *filters], strict=True)
        )

    def with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, ties, duplicates, skewed keys and malformed text."""
    gen = _MessyDataGenerator(seed)
    non_null_columns = ["job_role", "company_size", "work_mode", "burnout_score"]
    operations_rows = [
        rows.operations(
            gen.employer(), gen.mostly(MONTHS, MALFORMED_MONTHS), gen.uniform(20, 96)
        )
        for _ in range(300)
    ]
    return {
        "survey": [
            {"source_row": 3 * n} | gen.with_gaps(gen.answers()) for n in range(400)
        ],
        "survey_lines": [line for file_id in range(16) for line in gen.export(file_id)],
        "respondents": [
            rows.make_respondent(n, gen.employer())
            | gen.with_gaps(gen.answers(), *non_null_columns)
            for n in range(600)
        ],
        "response_feed": gen.with_repeats([gen.submission(n) for n in range(400)]),
        "companies": [
            gen.company(company_id) for company_id in [*COMPANY_IDS, "UNSTAFFED"]
        ],
        "company_feed": [gen.page(n) for n in range(80)],
        "organisations": [
            {
                "org_id": 7 * n % 61,
                "company_size": gen.mostly(list(COMPANY_SIZES), [None, "mnc"]),
            }
            for n in range(60)
        ],
        "interventions": [
            gen.with_gaps(gen.intervention(n), "intervention_id", "company_id")
            for n in range(70)
        ],
        "intervention_changes": gen.with_repeats([gen.change(n) for n in range(150)]),
        "monthly_operations": gen.with_repeats(
            [
                gen.with_gaps(row, "company_id", "period_month")
                for row in operations_rows
                if row["company_id"] not in COMPANY_IDS[20:]
            ]
        ),
        "saved_views": [gen.saved_view(5 * n) for n in range(70)],
    }


def write_messy_dataset(folder: Path, seed: int = 1) -> str:
    return rows.write_dataset(folder, **generate_messy_tables(seed))
