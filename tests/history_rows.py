"""Build small raw-history frames by hand for tests."""

from medallion.plans.breeds import RAW_COLUMNS

DEFAULTS = {
    "breed_group": "Toy", "bred_for": "Company", "species_id": "1", "origin": "Nowhere",
    "country_code": "XA", "description": "A breed.", "history": None, "temperament": "Alert",
    "life_span": "10 - 12 years", "weight__imperial": "10 - 20", "weight__metric": "5 - 10",
    "height__imperial": "8 - 12", "height__metric": "20 - 30", "image__url": "img",
}


def history_frame(spark, rows, columns=None):
    """``rows`` are dicts with id, load, name and overrides of DEFAULTS."""
    columns = columns or [c for c in RAW_COLUMNS if c != "perfect_for"]
    out = []
    for r in rows:
        values = dict(DEFAULTS)
        values.update({k: v for k, v in r.items() if k not in ("load",)})
        values["_load_id"] = r["load"]
        values.setdefault("_row_id", f"{r['id']}-{r['load']}")
        out.append(tuple(values.get(c) for c in columns))
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(out, schema)
