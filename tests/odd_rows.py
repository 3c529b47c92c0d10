"""Small synthetic tables randomly sampled from deliberately dirty edge-case values.

Low cardinality makes ties, duplicates and near matches common.
"""

import random

from tests.building import (
    POPULATIONS,
    budget_csv,
    truncate_document,
    detail_file,
    download,
    index_document,
    utc_timestamp,
    invoice_csv,
)
from tests.comparing import Record

_BLANKS = [None, "", " \t"]
_AMOUNTS = [
    *_BLANKS,
    "10",
    "10",
    "-10",
    "0",
    "12,5 EUR",
    ",5",
    "1,5E3",
    "n/d",
    "1.234,56",
    "2,675",
    "-0,005",
    "\x00+7",
]
_BUDGET_CHOICES = {
    "organization_id": [1, 1, 1, 2, 3, 4, 9],
    "file_year": [2024, 2025, 2026],
    "tippartida": ["Despeses"] * 6 + ["Ingressos", " Ingressos\n", "despeses", None],
    "anyacum": ["2024", "2025", " 2025", "2026,0", "+02026", "25", None],
    "desacum": [
        "Obligaciones Reconocidas",
        "Derechos Reconocidos Netos ",
        "Presupuesto Actual",
        "Altres",
        None,
    ],
    "programa": [
        "1651-Llum",
        "1651-Llums ",
        "0111-Deute",
        "I003-Genèrics",
        " 1651-x",
        "1651-",
        "12-3-",
        "-5-x",
        *_BLANKS,
    ],
    "subprograma": [
        "16511-Viari",
        "1651-Llum",
        '01111-El "gran", deute',
        "16511-a\nb",
        "10-Repetit",
        "--",
        *_BLANKS,
    ],
    "prjnom": [
        "1651105-001-Fanals",
        "0111105-001-Pla",
        "Sense codi",
        "\xa0",
        "1651-\n",
        "Deute públic",
        *_BLANKS,
    ],
    "parclsfun_grp": [
        "Enllumenat",
        " Enllumenat ",
        "Deute públic",
        "Ingressos, genèrics",
        "enllumenat",
        *_BLANKS,
    ],
    "parcapitol": [
        "2-Béns",
        "2-Béns",
        "6-Inversions",
        "1-Impostos",
        " 2-Béns",
        "02-Béns",
        "3-",
        "Béns",
        *_BLANKS,
    ],
    "parclseco_2d": [
        "22-Material",
        "21-  Obres",
        "60-Noves",
        "2-Béns",
        "Enllumenat",
        *_BLANKS,
    ],
    "parclseco_3d": [
        "221-Llum",
        "227-Neteja",
        "210-Vies",
        "600-Sòl",
        "22-Material",
        *_BLANKS,
    ],
    "parclseco": [
        "22100-Energia",
        "22700-Neteja viària",
        "6000-Curt",
        "6-0-x",
        *_BLANKS,
    ],
    "parclsfun_1d": ["1-Serveis", "0-Deute", "9-Govern", "I-Altres", *_BLANKS],
    "parclsfun_2d": ["16-Benestar", "15-Urbanisme", "01-Deute", *_BLANKS],
    "parclsfun": ["165-Enllumenat", "163-Neteja", "011-Deute", *_BLANKS],
    **dict.fromkeys(
        [
            "impassig_v3",
            "impassig_v4",
            "importpartotal",
            "importprjpartotal",
            "importpardefin",
            "importprjpardefin",
        ],
        _AMOUNTS,
    ),
}
_DATES = [
    *(
        "31-DES.-2021",
        "1-GEN.-2025",
        "31-DEC-2025",
        "1-JAN-2026",
        "8-GEN.-2026",
        "31-GEN.-2026",
        "5-MARÇ-2026",
    ),
    *(
        "31-DES.-2026",
        "1-GEN.-2027",
        "29-FEB-24",
        " 9 - GEN. - 2026 10:30",
        "1-FEBR.-2026-x",
    ),
]
_INVALID_DATES = [
    *_BLANKS,
    "29-FEB-2025",
    "1-gen.-2026",
    "1-GEN.",
    "0-JAN-2026",
    "1-JAN-10000",
    "1/JAN/2026",
]
_INVOICE_CHOICES = {
    "organization_id": [1, 1, 1, 2, 9],
    "received_at": [utc_timestamp(1, 31, 23), utc_timestamp(2, 1), utc_timestamp(12)],
    "data_fra": _DATES * 5 + _INVALID_DATES,
    "data_pagament": _DATES * 3 + _INVALID_DATES,
    "estat_fra": ["Pagada"] * 4
    + [" PAGADA ", "Registrada", "", "Proposta pagament", "Proposta pagament ", None],
    "import_fra": [*_AMOUNTS, "7500", "14999,99", "15000", "900000"],
    "nif_prov": ["B1", "B1", "b1 ", " B1", "A2", "33Z", "Ñ4", *_BLANKS],
    "nom_prov": [
        "Llums, S.L.",
        "LLUMS  SL",
        "Neteges Sol",
        "Neteges Sols",
        " . ",
        *_BLANKS,
    ],
    "concepte_fra": ["Energia", " energia", "Neteja viària", *_BLANKS],
}
_BOOKING_CHOICES = {
    "invoice_row_id": [*range(-20, 600), *[7] * 100],
    "economic_code": [
        "221",
        "221",
        " 227\n",
        "600",
        "22",
        "22100",
        "165",
        "999",
        *_BLANKS,
    ],
    "functional_code": ["165", "165", "011", "11", "163 ", "221", "n/d", *_BLANKS],
}
_PLAN_DATES = [
    *_BLANKS,
    "3/1/2024",
    "03/01/2024",
    "31/02/2024",
    "2026-12-31",
    "30/12/2026",
    "aviat",
    "1/2/",
]
_PROJECT_DATES = ["2026-01-05", " 2026-02-01T10:00", "05/01/2026"] * 4
_PROJECT_DATES += [*_BLANKS, "5/1/2026", "2026-02-30", "0000-01-01"]


class _RandomRowGenerator(random.Random):
    def row(self, choices: dict[str, list]) -> Record:
        return {name: self.choice(values) for name, values in choices.items()}

    def sparse(self, choices: dict[str, list]) -> Record:
        """Generate a JSON object with some keys omitted at random."""
        return {
            key: value
            for key, value in self.row(choices).items()
            if self.random() < 0.85
        }

    def some(self, choices: dict[str, list]) -> list[Record] | None:
        return (
            None
            if self.random() < 0.1
            else [self.sparse(choices) for _ in range(self.randrange(5))]
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    rng = _RandomRowGenerator(seed)
    invoices = [rng.row(_INVOICE_CHOICES) for _ in range(500)]
    index, details = _generate_investments(rng)
    return {
        "budget_rows": [rng.row(_BUDGET_CHOICES) for _ in range(400)],
        "invoice_rows": invoices + rng.choices(invoices, k=60),
        "source_files": _generate_downloads(rng),
        "investment_index": index,
        "investment_details": details,
        "plan_nodes": _generate_plan_nodes(rng),
        "stored_categories": [
            rng.row(
                {
                    "organization_id": [1, 2, 7],
                    "area_name": ["custom", "custom", "economic"],
                    "kind": ["G", "I"],
                    "code": ["1651", "10", "I003", "999"],
                    "custom_name_translations": [None, {"ca": "Vell", "es": None}],
                }
            )
            for _ in range(40)
        ],
        "stored_projects": [
            rng.row(
                {
                    "organization_id": [1, 1, 2, 3, 7],
                    "plan_name": [
                        None,
                        None,
                        None,
                        "action_1",
                        "agenda_1",
                        "agenda_2",
                        "action_9",
                    ],
                    "external_id": [
                        None,
                        "1",
                        "2",
                        "3",
                        "4",
                        "5",
                        "OB 1",
                        "ob 1",
                        "OB2",
                        "OB3",
                        "GONE",
                    ],
                    "title": [None, "Vell"],
                }
            )
            for _ in range(150)
        ],
        "populations": [
            *POPULATIONS,
            {"place_id": 3, "census_year": 2024, "population": 8},
            {"place_id": 3, "census_year": 2025, "population": None},
            {"place_id": 4, "census_year": 2023, "population": 40},
            {"place_id": 4, "census_year": 2024, "population": 0},
            {"place_id": 9, "census_year": 2025, "population": 5},
        ],
        "invoice_bookings": [rng.row(_BOOKING_CHOICES) for _ in range(500)],
    }


def _generate_downloads(rng: _RandomRowGenerator) -> list[Record]:
    def generate_dataset_csv() -> str:
        headers = rng.sample(["any", "concepte", "import"], 3) + rng.sample(
            ["Import", "import", "", "record_no", "load", '"a.b, `ç`"', "LOAD"],
            rng.randrange(3),
        )
        column_choices = {
            "any": ["2024", "2025", " 2025x", "0", ""],
            "concepte": ["Aigua", " Aigua ", "aigua", '"Llum,\r\n""nova"""', '""', " "],
        }
        rows = [
            [
                rng.choice(column_choices.get(name, ["10", '"-2,5"', "", "0"]))
                for name in headers
            ]
            for _ in range(rng.randrange(6))
        ]
        return rng.choice(["\n", "\r\n", "\n\r\n"]).join(
            ",".join(row) for row in [headers, *rows]
        ) + rng.choice(["", "\n"])

    invoices = [rng.row(_INVOICE_CHOICES) for _ in range(5)]
    invoices += [{**row, "estat_fra": "Conformada"} for row in invoices]
    csv_generators = {
        **dict.fromkeys(
            ["costs_2023.csv", "costs_2024.csv", "costs_2025.csv", "costs_extra.csv"],
            generate_dataset_csv,
        ),
        **dict.fromkeys(
            ["debt_total.csv", "debt_entity.csv"],
            lambda: rng.choice(["", "\ufeff"]) + generate_dataset_csv(),
        ),
        **dict.fromkeys(
            ["budget_2024.csv", "budget_2025.csv"],
            lambda: budget_csv(
                *(rng.row(_BUDGET_CHOICES) for _ in range(rng.choice([0, 25, 25])))
            ).replace("Fanals", 'Fanals de "Can Roca"'),
        ),
        "invoices.csv": lambda: invoice_csv(
            *rng.choices(invoices, k=rng.choice([0, 12, 12]))
        ),
    }
    files = [
        download(name, generate_csv(), rng.choice([3, 8, 9, 11]), organization)
        for organization in (1, 2, 3, 9)
        for name, generate_csv in csv_generators.items()
        for _ in range(rng.randrange(1, 4))
    ]
    for file in rng.sample(files, len(files) // 4):
        content = file["raw_bytes"]
        file["raw_bytes"] = rng.choice(
            [
                b"",
                b"\r\n\n",
                content + b'\n"',
                content + b"\nx\n",
                content[:-9],
                content + b"\xe9",
            ]
        )
    rng.shuffle(files)
    return files


def _generate_investments(
    rng: _RandomRowGenerator,
) -> tuple[list[Record], list[Record]]:
    amounts = [None, 100, 110.005, 111, "120,5", "1.234,56", -5, 0, 1e16 / 1e13, True]
    codes = [None, "OB 1", "OB2", "OB3", "OB4", "OB5", "OB6"]
    extra_fields = {
        "tipus": [None, "Via", "Parc", "Nou", " "],
        "tipus_projecte": [None, "Obra", " Obra", 3],
        "import": amounts,
    }
    attachment = {
        "id": [1, "x", None],
        "codi": ["PNG"],
        "nom": ["Foto", None],
        "filename": ["a.png", "b.png"],
    }
    attachment["content"] = ["QUJD\r\nREVG\n", "QQ==", "\n", None]
    state = {
        "codi": ["5", "10", "10", "99", None],
        "nom": ["Creat", "Nou"],
        "data": _PROJECT_DATES,
        "ordre": [1, "2"],
    }
    funding = {
        "font": [{"id": "F1", "nom": "Propi"}, "F1", None],
        "import": amounts,
        "altre": [1],
    }

    def generate_index_entry() -> Record:
        return rng.sparse(
            {
                "id": [None, *range(1, 26), "2", "x y"],
                "codi": codes,
                "element": ["E", None],
                **extra_fields,
            }
        )

    def generate_detail() -> Record:
        choices = {
            "codi": codes,
            "nom_projecte": [None, 'El "pont"\n', "Plaça 😀", 7],
            "estat": ["-", "En obres", "Obres", " Obres", "", None],
            "any_pla": [2025, 2025.0, 2025.5, "2025", [], None],
            "wkt": ["POINT( )", "POINT(1 2)", {"x": 1}],
            "data_inici": _PROJECT_DATES,
            "adjudicatari": ["Llums SL", "llums, s.l. ", "Altres", ".", None],
            "partida": ["1651105-001", " 0111105-001", "7", "", None, 7],
            "any_partida": [2025, 2024.0, 2025.5, "2025"],
            "mapa": [{"zoom": [1, None]}, None],
            "tasques": [[{"feta": True}], []],
            "Notes.a": [None, 1],
            "zones": [
                rng.some(
                    {"id": ["Z1", "Z2", "", None], "nom": ["Centre", "Port", None]}
                )
            ]
            * 4
            + ["Z1", [None]],
            "estats": [rng.some(state)],
            "financament": [rng.some(funding), [{}, 3]],
            **{
                key: [rng.some(attachment)]
                for key in ("imagen_principal", "imagenes", "documents")
            },
            **dict.fromkeys(
                ["import_licitacio", "import_adjudicacio", "import_liquidacio"], amounts
            ),
            **extra_fields,
        }
        return rng.sparse(choices)

    index = [
        index_document(
            *(generate_index_entry() for _ in range(size)),
            organization=organization,
            new_api=new_api,
        )
        for organization, size, new_api in [
            (1, 30, False),
            (2, 25, True),
            (1, 20, True),
            (3, 0, True),
        ]
    ]
    index += [
        truncate_document(index[1]),
        {
            "organization_id": 4,
            "new_api": True,
            "raw_json": '{"items":[{"llistaobres2":{}}]}',
        },
    ]
    details = [
        detail_file(f"{project_id}{suffix}", generate_detail(), month, organization)
        for organization in (1, 2)
        for project_id in [*range(1, 28), "x y"]
        for suffix in (".json", "-new.json")
        for month in rng.sample(range(1, 13), rng.choice([0, 1, 1, 1, 2, 2]))
    ]
    for file in rng.sample(details, 20):
        text = file["raw_json"]
        file["raw_json"] = rng.choice(
            ["", "{}", '{"items":[]}', text[:-3], text + "]", text + " junk"]
        )
    return index, details + details[:5]


def _generate_plan_nodes(rng: _RandomRowGenerator) -> list[Record]:
    date_labels = [
        "Data inici prevista",
        "Data final prevista",
        "Data inici real",
        "Data final real",
        "Altra",
    ]
    raw_json_values = [
        '"Obres"',
        '""',
        '[{"nom":"Llum"},{"nom":"B"}]',
        '[{"nom":null}]',
        "[]",
        "7",
        '{"nom":"X"}',
        '["x',
        None,
    ]

    def generate_node(
        plan: str, organization: int, node_no: int, leaf_levels: list[str | None]
    ) -> Record:
        is_leaf = rng.random() < 0.5 and bool(leaf_levels)
        choices = {
            "id": [str(node_no)] * 12 + [None, "3"],
            "id_parent": (
                [str(node_no - 1)] * 8 + [str(rng.randrange(30))] * 3 + [None, "absent"]
                if node_no
                else [None]
            ),
            "nivell": leaf_levels if is_leaf else ["1", "2", "3", "4", "7", "02", None],
            "es_fulla": ["1"] if is_leaf else ["0", None],
            "id_plan": ["1", "2"],
            "nom": [None, f'Acció "{node_no}"'],
            "codi": [None, "1.1"],
            "descripcio": [None, "Dues\nlínies"],
            "codi_tipus": [None, "Col·lecció", "ÀMBIT  (2)", "a_b", "Línia ñ"],
            "progres": ["0", "0", " 0", "12,5", "99.5%", "100", None],
            "l_estats": [
                rng.some({"codi": ["OK", "", " ", None], "nom": ["Bé", "Be", None]})
            ],
            "l_dates": [rng.some({"literal": date_labels, "data": _PLAN_DATES})],
            "l_comentaris": [
                rng.some({"data": _PLAN_DATES, "valor": ["Z", "A", None]})
            ],
            "l_trimestres": [
                rng.some(
                    {
                        "literal": ["1er Trimestre", "5è"],
                        "estat": ["RETARD", "SENSE", "?"],
                        "valor": ["40", None],
                    }
                )
            ],
            **dict.fromkeys(
                ["l_valoracions", "nom_responsable", "nomouact"], raw_json_values
            ),
        }
        return {"organization_id": organization, "plan_name": plan, **rng.row(choices)}

    plans = [
        ("action_1", 1, ["3"]),
        ("agenda_1", 1, ["3", "4"]),
        ("agenda_2", 1, [None]),
        ("action_1", 2, []),
    ]
    plans += [("agenda_1", 2, ["2", None])]
    return [
        generate_node(plan, organization, i, levels)
        for plan, organization, levels in plans
        for i in range(30)
    ]
