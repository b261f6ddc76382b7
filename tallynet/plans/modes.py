"""Run modes for the staged pipeline entry points."""

from enum import StrEnum

ALL_STAGES = "all"


class RunMode(StrEnum):
    """Pipeline stages, in execution order."""

    FEATURES = "features-extraction"
    TOPOLOGY = "topology-builder"
    NETWORK = "network-query"
    EMPIRICAL = "empirical-joint"
    VALIDATION = "validation"

    @classmethod
    def parse(cls, name: str | None) -> "RunMode":
        """Parse a run mode name. ``oracle`` is an alias for the empirical joint, which is the ground truth."""
        modes = {mode.value: mode for mode in cls} | {"oracle": cls.EMPIRICAL}
        if name not in modes:
            reason = f"unknown run mode {name!r}" if name else "no run mode was given"
            raise ValueError(f"{reason}; choose one of {', '.join(cls)}")
        return modes[name]

    @classmethod
    def select(cls, name: str | None) -> list["RunMode"]:
        """Return the modes to run: every mode for ``all``, otherwise only the named mode."""
        return list(cls) if name == ALL_STAGES else [cls.parse(name)]
