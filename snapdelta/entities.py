"""Entity descriptions: which columns form the key, which are compared and
which are only carried along.

Operators never name registry columns themselves; they receive an ``Entity``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entity:
    """One kind of record that snapshots hold.

    ``keys`` identify a record, ``tracked`` columns are compared to decide
    whether it changed, ``carried`` columns travel with it unchanged.
    ``row_filter`` is a SQL predicate applied before deduplication (for
    example, head-office rows only).  ``base`` is the name run requests and
    crosswalks use for the entity, and ``id_column`` the downstream id a
    crosswalk maps each key to.
    """

    name: str
    base: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    row_filter: str | None = None
    id_column: str = "id_chave_dynamics"

    @property
    def key(self) -> str:
        if len(self.keys) != 1:
            raise ValueError(f"entity {self.name} has a composite key {self.keys}")
        return self.keys[0]

    @property
    def columns(self) -> list[str]:
        """Key, tracked and carried columns, in that order."""
        return [*self.keys, *self.tracked, *self.carried]

    @property
    def values(self) -> list[str]:
        """Tracked then carried columns: the survivor order of deduplication."""
        return [*self.tracked, *self.carried]

    def filter_condition(self) -> Column | None:
        return F.expr(self.row_filter) if self.row_filter else None


# Registry entities.  The company (root) entity keeps head-office rows only;
# branch 0001 is by convention the head office of a company.
ROOT = Entity(
    name="root",
    base="CNPJ9",
    keys=("num_cpfcnpj",),
    tracked=("des_nome_cliente_razao_social",),
    carried=("des_cpfcnpj_status",),
    row_filter="filial = '0001'",
)
BRANCH = Entity(
    name="branch",
    base="CNPJ14",
    keys=("num_cpfcnpj14",),
    tracked=("des_nome_cliente_razao_social",),
    carried=("des_cpfcnpj14_status",),
)

# Published ("mesh") snapshot entities.
MESH_ROOT = Entity(
    name="mesh_root",
    base="CNPJ9",
    keys=("cnpj_raiz",),
    tracked=("razao_social", "id_chave_cliente"),
    carried=("status_cnpj",),
)
MESH_COLUMNS = (
    "data", "cnpj_raiz", "cnpj9", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj",
    "razao_social", "id_chave_cliente", "id_cliente", "status_cnpj", "ts_carga",
)
MESH_AUDIT = Entity(
    name="mesh_audit",
    base="CNPJ9",
    keys=("cnpj9",),
    tracked=("razao_social", "id_cliente"),
    carried=tuple(c for c in MESH_COLUMNS if c not in ("cnpj9", "razao_social", "id_cliente")),
)
MESH_BRANCH = Entity(name="mesh_branch", base="CNPJ14", keys=("cnpj_raiz", "cnpj"))
# Establishment identity inside a published snapshot.
MESH_ESTABLISHMENT_KEYS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj")

REGISTRY_COLUMNS = (
    "anomesdia", "num_cpfcnpj", "num_cpfcnpj14", "filial",
    "des_nome_cliente_razao_social", "des_cpfcnpj_status", "des_cpfcnpj14_status",
)

REGISTRY_ENTITIES = {ROOT.base: ROOT, BRANCH.base: BRANCH}


def registry_entity(base: str) -> Entity:
    """The registry entity a run request or crosswalk names (CNPJ9 or CNPJ14)."""
    try:
        return REGISTRY_ENTITIES[base]
    except KeyError:
        raise ValueError(f"unknown entity {base!r}; expected one of {sorted(REGISTRY_ENTITIES)}") from None
