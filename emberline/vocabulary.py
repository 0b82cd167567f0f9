"""Category values and display labels shared by all jobs. Labels are in Spanish."""

COMPANY_SIZES = ("Startup", "Mid-size", "Large", "MNC")
WORK_MODES = ("Remote", "Hybrid", "Onsite")
BURNOUT_LEVELS = ("Low", "Moderate", "High")

# Wildcard values for interventions that target every role or every work mode.
ALL_ROLES = "All roles"
ALL_MODES = "All"

# Display labels by intervention status.
STATUS_LABELS = {
    "Active": "Activa",
    "Planned": "Planificada",
    "Completed": "Completada",
    "Paused": "Pausada",
}

# Statuses that count as addressing risk, as started, and as incurring cost, respectively.
ACTIVE_STATUSES = ("Active", "Planned")
STARTED_STATUSES = ("Active", "Completed")
FUNDED_STATUSES = ("Active", "Planned", "Completed")

# Display labels by intervention type. Plans cycle through the types in this order.
INTERVENTION_TYPE_LABELS = {
    "Manager enablement": "Liderazgo y soporte manager",
    "Meeting load reduction": "Reduccion de reuniones",
    "Focus time program": "Tiempo protegido de foco",
    "Mental health support": "Apoyo en salud mental",
    "Overtime control": "Control de horas extra",
    "Recovery and sleep campaign": "Recuperacion y descanso",
    "Workload triage": "Priorizacion de carga",
    "Flexible schedule reset": "Ajuste de flexibilidad horaria",
}
INTERVENTION_TYPES = tuple(INTERVENTION_TYPE_LABELS)

# Survey answers that an employer can act on, mapped to (display label, display theme).
RISK_FACTOR_LABELS = {
    "work_life_balance": ("Balance vida-trabajo", "recuperacion"),
    "manager_support": ("Soporte manager", "soporte"),
    "sleep_hours": ("Horas de sueno", "recuperacion"),
    "work_hours_per_week": ("Horas semanales", "carga"),
    "overtime_hours": ("Horas extra", "carga"),
    "stress_level": ("Estres percibido", "carga"),
}
RISK_FACTORS = tuple(RISK_FACTOR_LABELS)

# Default random seeds for respondent-level sampling and intervention planning.
RESPONDENT_SEED = 20260622
PLANNING_SEED = 20260623
