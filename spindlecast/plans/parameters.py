"""Save and load fitted power transforms and scalers so they can be applied to new data without refitting."""

from collections.abc import Mapping, Sequence

from spindlecast.errors import UnusableModelError
from spindlecast.operators.power_transform import PowerTransform
from spindlecast.operators.scaling import Scaler
from spindlecast.sources.store import TableStore


def save_power_transforms(
    transforms: Mapping[str, PowerTransform], store: TableStore
) -> None:
    """Save the power transforms to the store, overwriting any existing ones."""
    with store.update() as txn:
        txn.notes["transforms"] = {
            signal: transform._asdict() for signal, transform in transforms.items()
        }


def load_power_transforms(store: TableStore) -> dict[str, PowerTransform]:
    """Load the saved transform for each signal, in the format expected by `apply_power_transforms`."""
    return {
        signal: PowerTransform(**params)
        for signal, params in _load_saved_parameters(store, "transforms").items()
    }


def save_scaler(columns: Sequence[str], scaler: Scaler, store: TableStore) -> None:
    """Save the scaler and the columns it was fitted on, overwriting any existing scaler."""
    with store.update() as txn:
        txn.notes["scaler"] = {"columns": list(columns), "moments": scaler._asdict()}


def load_scaler(store: TableStore) -> tuple[list[str], Scaler]:
    """Load the saved column names and scaler, in the format expected by `scale_columns`."""
    params = _load_saved_parameters(store, "scaler")
    return params["columns"], Scaler(**params["moments"])


def _load_saved_parameters(store: TableStore, key: str) -> dict:
    metadata = store.snapshot().notes
    if key not in metadata:
        raise UnusableModelError(f"{store.folder} holds no saved {key}")
    return metadata[key]
