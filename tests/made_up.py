"""Synthetic test dataset with many respondents across a few companies."""

from pathlib import Path
from random import Random

from emberline import schemas
from tests import rows

NUM_RESPONDENTS = 3000


def write_synthetic_dataset(folder: Path) -> str:
    """Write the base tables and a survey, with answers randomised so they compress poorly."""
    rng = Random(1)
    company_ids = [f"C{n}" for n in range(20)]
    double_columns = [
        field.name for field in schemas.ANSWERS if field.dataType == schemas.DOUBLE
    ]

    def random_answers() -> dict:
        return {name: rng.uniform(1, 7) for name in double_columns}

    return rows.write_dataset(
        folder,
        survey=[
            {"source_row": n} | rows.answers() | random_answers()
            for n in range(NUM_RESPONDENTS)
        ],
        respondents=[
            rows.make_respondent(n, rng.choice(company_ids)) | random_answers()
            for n in range(NUM_RESPONDENTS)
        ],
        companies=[*map(rows.company, company_ids)],
        interventions=[rows.intervention("I") | {"company_id": "C1"}],
        monthly_operations=[*map(rows.operations, company_ids)],
    )
