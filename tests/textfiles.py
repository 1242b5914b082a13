"""Small source folders written as the published files are: pipe-delimited,
ISO-8859-1, with a header.  The rows are made up for the tests."""

from __future__ import annotations

import os

HEADER = ("id|Date mutation|Nature mutation|Valeur fonciere|Commune|Code departement|"
          "Type local|Surface reelle bati")

# Made-up lines covering every bound, malformed values, medians and rounding.
A_TXT = """\
1|15/01/2020|Vente|200000,00|Évry|01|Maison|100
2|29/02/2020|Vente|150000,00|  évry |01|Appartement|50
3|31/12/2020|Vente|900000,00|ÉVRY|01|Maison|100
4|01/01/2024|Vente|175000,00|Évry|01|Maison|50
5|02/06/2024|Vente|250000,00|Évry|01|Appartement|62,5
6|02/06/2024|Vente|100000,00|Evry|01|Maison|50
7|03/03/2020|Vente|360000,00|Évry|2A|Maison|20
8|03/03/2020|Vente|80010,00|Brie|01|Maison|80
9|03/03/2020|Vente|80010,00|Brie|01|Maison|80
10|04/04/2021|Vente|100000,00||01|Maison|50
11|04/04/2020|Echange|100000,00|Évry|01|Maison|50
12|04/04/2020|vente|100000,00|Évry|01|Maison|50
13|04/04/2020|Vente|100000,00|Évry|01|Dépendance|50
14|04/04/2020|Vente|100000,00|Évry|01||50
15|04/04/2020|Vente|100000,00|Évry|01|Maison|15
16|04/04/2020|Vente|20000,00|Évry|01|Maison|20
17|04/04/2020|Vente|50000,00|Évry|01|Maison|100
18|04/04/2020|Vente|400000,00|Évry|01|Maison|20
19|04/04/2020|Vente||Évry|01|Maison|50
20|04/04/2020|Vente|100000,00|Évry|01|Maison|
21|04/04/2020|Vente|100000,00|Évry|01|Maison|0
22|31/02/2020|Vente|100000,00|Évry|01|Maison|50
23|2020-04-04|Vente|100000,00|Évry|01|Maison|50
24|04/04/2020|Vente|100 000,00|Évry|01|Maison|50
25|04/04/2020|Vente|NaN|Évry|01|Maison|50
"""

B_TXT = "26|05/05/2020|Vente|100000,00|Évry|01|Maison|100\n"

# Expected pooled trends of A_TXT.
A_TRENDS = {
    ("01", "ÉVRY", 2020): (3000.0, 3),
    ("01", "ÉVRY", 2024): (3750.0, 2),
    ("01", "EVRY", 2024): (2000.0, 1),
    ("2A", "ÉVRY", 2020): (18000.0, 1),
    ("01", "BRIE", 2020): (1000.13, 2),
    ("01", None, 2021): (2000.0, 1),
}


def write_file(folder: str, name: str, body: str, header: str = HEADER) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="iso-8859-1", newline="\n") as f:
        f.write(header + "\n" + body)
    return path


def reorder(header: str, body: str, order: list[int]) -> tuple[str, str]:
    """The same lines with their columns in another order."""
    def pick(line: str) -> str:
        fields = line.split("|")
        return "|".join(fields[i] for i in order)
    return pick(header), "".join(pick(line) + "\n" for line in body.splitlines())
