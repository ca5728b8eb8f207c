"""Column groups and types of the payroll and bank tables."""

from __future__ import annotations

MONEY = "decimal(18,2)"

# Personal fields of a roster row and of the employee master, after the id.
PERSONAL_FIELDS = (
    "nombre", "apellido_1", "apellido_2", "curp", "id_legal", "id_sexo", "fec_nac",
    "fec_alta_empleado", "fec_antiguedad", "numero_ss", "dias_lab", "id_reg_issste",
    "ahorr_soli_porc", "estado", "deleg_municip", "poblacion", "colonia", "direccion",
    "codigo_postal", "num_interior", "num_exterior", "calle", "n_delegacion_municipio",
    "ent_federativa", "n_puesto",
)

# Assignment fields: post, unit, payroll group and bank data, after the id.
ASSIGNMENT_FIELDS = (
    "id_unidad_adm", "id_subunidad", "id_direccion_adm", "id_subdireccion", "id_jud",
    "id_oficina", "id_tipo_nomina", "id_universo", "id_nivel_salarial", "id_puesto",
    "id_turno", "id_plaza", "id_zona_pagadora", "id_banco", "num_cuenta", "sit_plaza_emp",
    "id_sindicato",
)

# Roster fields typed as something other than trimmed text.
ROSTER_DATE_FIELDS = ("fec_nac", "fec_alta_empleado", "fec_antiguedad")
ROSTER_INT_FIELDS = ("dias_lab",)
ROSTER_DOUBLE_FIELDS = ("ahorr_soli_porc",)
AMOUNT_FIELDS = ("percepciones", "deducciones", "liquido")

# Program fields carried from the first detail line into the pay totals.
PROGRAM_FIELDS = ("id_programa", "id_prog_especial", "id_activ_inst", "id_grado", "id_sector")

# Contractor workbook sheets and their expected header widths.
FEES_SHEET = "POSTNOMINA"
ANNEX_SHEET = "ANEXO I"
FEES_HEADER_WIDTH = {FEES_SHEET: 20, ANNEX_SHEET: 17}
FEES_HEADER_ROW = 10

# Transfer files are 5 or 6 columns wide.
TRANSFER_WIDTHS = (5, 6)

# Fixed-width long statement: 1-based start and width of each field.
LONG_STATEMENT_FIELDS = (
    ("fecha_op", 1, 11), ("fecha_val", 12, 11), ("movto", 23, 13), ("codigo", 36, 8),
    ("concepto", 44, 39), ("cargo", 83, 23), ("abono", 106, 23), ("saldo", 129, 23),
)

# Output columns of the movement tables.
MOVEMENT_COLUMNS = ("source_file", "row_no", "numero_cuenta", "fecha_op", "fecha_val", "movto",
                    "concepto", "cargo", "abono", "saldo", "codigo", "cheque")
