"""Double buffering that replaces a directory only after its new contents are fully written."""

from dataclasses import dataclass

from entrymart.storage.files import Location

SWAP_SUFFIX = ".switching"


@dataclass(frozen=True)
class DoubleBufferedFolder:
    """A pair of directories where new data is staged in ``spare`` and then swapped with ``live``.

    Nothing is deleted: the previous version remains in ``spare`` until the next one overwrites it.
    """

    live: Location
    spare: Location

    @property
    def switching(self) -> Location:
        """The temporary location of the previous version during a swap."""
        return self.spare.beside(SWAP_SUFFIX)

    def switch(self) -> None:
        """Promote ``spare``, which must be fully written, to ``live``."""
        if self.live.exists():
            self.live.rename(self.switching)
            self.finish_switch()
        else:
            self.spare.rename(self.live)

    def finish_switch(self) -> None:
        """Complete the pending swap, if any."""
        if self.switching.exists():
            if not self.live.exists():
                self.spare.rename(self.live)
            self.switching.rename(self.spare)
