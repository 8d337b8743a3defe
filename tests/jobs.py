"""Look up a job of ``fleetlens.plans`` by its query name."""

from fleetlens.plans import database, field, fleet, investment, market, sales

MODULES = (database, field, fleet, investment, market, sales)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
