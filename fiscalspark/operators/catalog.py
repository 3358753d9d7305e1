"""Lookups over the yearly hierarchy and the invariant code lists.

These are the browse queries of the budget: lists filtered by year and
parent, text search, the invariant dimensions and the nested mission tree.
Optional filters follow one rule: only ``None`` means "no filter", so ``0``
or ``''`` filter literally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_missions(missions: DataFrame, annee: int, type_budget: str | None = None) -> DataFrame:
    df = missions.filter(F.col("annee") == annee)
    if type_budget is not None:
        df = df.filter(F.col("type_budget") == type_budget)
    return df.select("code", "type_budget", "libelle", "libelle_abrege").orderBy("code")


def search_missions(missions: DataFrame, annee: int, q: str,
                    type_budget: str | None = None) -> DataFrame:
    """Missions whose code or labels contain ``q``, ignoring case (not accents)."""
    needle = (q or "").strip().lower()
    df = list_missions(missions, annee, type_budget)
    if needle:
        hit = (F.lower("code").contains(needle) | F.lower("libelle").contains(needle)
               | F.lower(F.coalesce("libelle_abrege", F.lit(""))).contains(needle))
        df = df.filter(hit)
    return df


def list_programmes(programmes: DataFrame, missions: DataFrame, annee: int,
                    mission_code: str | None = None, ministere_code: int | None = None) -> DataFrame:
    df = programmes.filter(F.col("annee") == annee)
    if mission_code is not None:
        df = df.filter(F.col("mission_code") == mission_code)
    if ministere_code is not None:
        df = df.filter(F.col("ministere_code") == ministere_code)
    labels = missions.filter(F.col("annee") == annee).select(
        F.col("code").alias("mission_code"), F.col("libelle").alias("mission_libelle"))
    return df.join(labels, "mission_code", "left").select(
        "code", "libelle", "libelle_abrege", "mission_code", "ministere_code", "type_budget",
        "mission_libelle").orderBy("code")


def list_actions(actions: DataFrame, annee: int, programme_code: int) -> DataFrame:
    return (actions.filter((F.col("annee") == annee) & (F.col("level") == "ACT")
                           & (F.col("programme_code") == programme_code))
            .select("code", "libelle").orderBy("code"))


def list_sous_actions(actions: DataFrame, annee: int, programme_code: int,
                      action_code: str) -> DataFrame:
    return (actions.filter((F.col("annee") == annee) & (F.col("level") == "SSA")
                           & (F.col("programme_code") == programme_code)
                           & (F.col("action_code") == action_code))
            .select("code", "libelle").orderBy("code"))


def list_ministeres(ministeres: DataFrame, annee: int) -> DataFrame:
    return (ministeres.filter(F.col("annee") == annee)
            .select("code", "libelle", "libelle_abrege").orderBy("code"))


def list_constants(budget_codes: DataFrame, titre: str | int | None = None) -> DataFrame:
    df = budget_codes
    if titre is not None:
        df = df.filter((F.col("kind") == "categorie") & (F.col("parent_code") == str(titre)))
    return df.select("code", "kind", "parent_code", "libelle")


def seed_dimensions(budget_codes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Budget types, titres and categories as one table; stored rows win."""
    kind = F.col("kind")
    as_int = F.col("code").try_cast("int")
    seeded = budget_codes.filter(kind.isin("type_budget", "titre", "categorie")).select(
        "kind",
        F.when(kind == "type_budget", F.col("code")).otherwise(as_int.cast("string")).alias("code"),
        F.when(kind == "categorie", F.col("parent_code").try_cast("int")).alias("titre_code"),
        "libelle",
    ).filter(F.col("code").isNotNull())
    # Within one code list the first row of a key wins.
    seeded = seeded.dropDuplicates(["kind", "code"])
    if existing is None:
        return seeded
    return existing.unionByName(seeded.join(existing, ["kind", "code"], "left_anti"))


def mission_tree(missions: DataFrame, programmes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each mission with its programmes, actions and sous-actions, nested.

    Children are gathered bottom-up, one ``collect_list`` per parent, so a
    list never holds more than one parent's children.
    """
    ssa = (actions.filter(F.col("level") == "SSA")
           .groupBy("annee", "programme_code", "action_code")
           .agg(F.array_sort(F.collect_list(F.struct("code", "libelle"))).alias("sous_actions")))
    act = (actions.filter(F.col("level") == "ACT")
           .select("annee", "programme_code", F.col("code").alias("action_code"), "libelle")
           .join(ssa, ["annee", "programme_code", "action_code"], "left")
           .groupBy("annee", "programme_code")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("action_code").alias("code"), "libelle",
               F.coalesce("sous_actions", F.array().cast(
                   "array<struct<code:string,libelle:string>>")).alias("sous_actions")))
           ).alias("actions")))
    action_type = ("array<struct<code:string,libelle:string,"
                   "sous_actions:array<struct<code:string,libelle:string>>>>")
    pgm = (programmes.select("annee", F.col("code").alias("programme_code"), "libelle",
                             "ministere_code", "mission_code")
           .join(act, ["annee", "programme_code"], "left")
           .groupBy("annee", "mission_code")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("programme_code").alias("code"), "libelle", "ministere_code",
               F.coalesce("actions", F.array().cast(action_type)).alias("actions")))
           ).alias("programmes")))
    programme_type = f"array<struct<code:int,libelle:string,ministere_code:int,actions:{action_type}>>"
    return (missions.join(pgm.withColumnRenamed("mission_code", "code"), ["annee", "code"], "left")
            .select("annee", "code", "libelle", "type_budget",
                    F.coalesce("programmes", F.array().cast(programme_type)).alias("programmes")))


def _nomenclature_sql() -> str:
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return NOMENCLATURE_CTES


_NOM_SQL = _nomenclature_sql()

# The catalog lists for their default year: the latest year with a programme
# hierarchy (ministries: the latest year with ministries), no other filter.
LIST_MISSIONS_SQL = f"""WITH {_NOM_SQL}
SELECT code, type_budget, libelle, libelle_abrege FROM nomenclature_missions
WHERE annee = (SELECT max(annee) FROM nomenclature_programmes)"""

LIST_PROGRAMMES_SQL = f"""WITH {_NOM_SQL}
SELECT p.code, p.libelle, p.libelle_abrege, p.mission_code, p.ministere_code, p.type_budget,
  m.libelle AS mission_libelle
FROM nomenclature_programmes p
LEFT JOIN nomenclature_missions m ON m.annee = p.annee AND m.code = p.mission_code
WHERE p.annee = (SELECT max(annee) FROM nomenclature_programmes)"""

LIST_MINISTERES_SQL = f"""WITH {_NOM_SQL}
SELECT code, libelle, libelle_abrege FROM nomenclature_ministeres
WHERE annee = (SELECT max(annee) FROM nomenclature_ministeres)"""

# The code list as stored.
LIST_CONSTANTS_SQL = "SELECT code, kind, parent_code, libelle FROM budget_codes"

# Budget types, titres and categories flattened into one table, on a first run.
SEED_DIMENSIONS_SQL = """
SELECT * FROM (
  SELECT kind,
    CASE WHEN kind = 'type_budget' THEN code
         ELSE CAST(TRY_CAST(code AS INTEGER) AS VARCHAR) END AS code,
    CASE WHEN kind = 'categorie' THEN TRY_CAST(parent_code AS INTEGER) END AS titre_code,
    libelle
  FROM budget_codes WHERE kind IN ('type_budget', 'titre', 'categorie'))
WHERE code IS NOT NULL"""
