"""The academic preset: codes, lists and constants the registrar jobs use.

Operators take these as keyword defaults, so the same code serves any table of
entities observed over periods; pass other values to change a rule.
"""

from __future__ import annotations

# Attempt outcomes as the registrar writes them.
APPROVED = "APROVADO"
FAILED_OUTCOMES = ("REPROVADO POR NOTA", "REPROVADO NOTA E FALTA", "REPROVADO POR FALTA")
WITHDRAWN = "TRANCADO"
CANCELLED = "CANCELADO"
WITHDRAWN_OUTCOMES = (WITHDRAWN, CANCELLED)
KNOWN_OUTCOMES = (APPROVED, *FAILED_OUTCOMES, *WITHDRAWN_OUTCOMES)

# Detailed outcome -> outcome group; anything else has no group.
OUTCOME_GROUPS = {
    "REPROVADO POR NOTA": "REPROVADO",
    "REPROVADO NOTA E FALTA": "REPROVADO",
    "REPROVADO POR FALTA": "REPROVADO",
    "TRANCADO": "TRANCADO",
    "CANCELADO": "CANCELADO",
    "APROVADO": "APROVADO",
}

# Grade a course needs to be passed (grades run from 0 to 10).
PASS_MARK = 6.0

# Raw (year, semester) terms taught remotely, judged before folding.
ONLINE_TERMS = ((2020, 3), (2021, 1), (2021, 2))

# Special (year, semester) terms counted as semester 2 of the same year.
FOLDED_TERMS = ((2011, 3), (2014, 3), (2018, 4), (2019, 4), (2020, 3))
FOLD_TO_SEMESTER = 2

# Planned number of semesters per degree programme.
PROGRAMME_SEMESTERS = {"PJM": 10, "CJM": 10, "EJM": 10, "SJM": 8}

# Programme codes the register accepts (AJM has no credit-hour requirement yet).
VALID_PROGRAMMES = ("PJM", "CJM", "EJM", "SJM", "AJM")

# Birth cities counted as near the campus.  The list is kept as the original
# analysis wrote it: a missing comma fused two towns into one entry, so
# NOVA ERA and SAO DOMINGOS DO PRATA never match on their own.
NEARBY_CITIES = (
    "JOAO MONLEVADE",
    "ITABIRA",
    "BELA VISTA DE MINAS",
    "SAO GONCALO DO RIO ABAIXO",
    "RIO PIRACICABA",
    "JOAO MONLEVADE",
    "ALVINOPOLIS",
    "BARAO DE COCAIS",
    "SAO DOMINGOS DO PRATA" "NOVA ERA",
    "SANTA BARBARA",
)
# The same list with the two towns separated, for callers who want that intent.
NEARBY_CITIES_SEPARATED = tuple(
    c for c in NEARBY_CITIES if c != "SAO DOMINGOS DO PRATANOVA ERA"
) + ("SAO DOMINGOS DO PRATA", "NOVA ERA")
CAMPUS_CITY = "JOAO MONLEVADE"

# First admission year selected through the national exam (ENEM).
ENEM_START_YEAR = 2011

# Per-term count columns: category value -> output column.
OUTCOME_COUNT_COLUMNS = {
    "APROVADO": "qnt_de_disciplinas_ap_no_periodo",
    "REPROVADO": "qnt_de_disciplinas_rp_no_periodo",
    "TRANCADO": "qnt_de_disciplinas_tr_no_periodo",
    "CANCELADO": "qnt_de_disciplinas_ca_no_periodo",
}
DEPARTMENT_COUNT_COLUMNS = {
    "DECEA": "qnt_departamento_decea",
    "DECSI": "qnt_departamento_decsi",
    "DEELT": "qnt_departamento_deelt",
    "DEENP": "qnt_departamento_deenp",
}
KIND_COUNT_COLUMNS = {
    "O": "qnt_carater_obrigatoria",
    "F": "qnt_carater_facultativa",
    "E": "qnt_carater_eletiva",
}

# Statuses that mean a student left the programme without a degree.
LEFT_STATUSES = ("DESISTENTE", "DESLIGADO", "TRANSFERIDO")
GRADUATED_STATUS = "FORMADO"
# Enrolled and attending; enrolled but on leave.
ACTIVE_STATUS = "ATIVO"
ON_LEAVE_STATUS = "TRANCADO"

# Standard column names of the registrar tables.
STUDENT = "mat_id"
YEAR = "ano"
SEMESTER = "semestre"
TERM = "periodo_que_cursou"
ORDINAL = "periodo_que_fez_a_disciplina"
