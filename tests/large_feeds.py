"""A synthetic event feed with ids long enough that a full shuffle dominates total shuffle bytes."""

from hashlib import shake_128

from tests.building import event

SINGLES, ID_LENGTH = 2000, 512
FULL_SHUFFLE_BYTES = SINGLES * ID_LENGTH


def make_events_with_long_ids():
    """Return mostly unique, on-time events, plus a few late, duplicate and null-field events."""
    event_ids = (shake_128(b"%d" % i).hexdigest(ID_LENGTH // 2) for i in range(SINGLES))
    events = [
        event(event_id, "page_view", "03-01 10:00", "03-01") for event_id in event_ids
    ]
    events += [
        event("late", "page_view", "03-01 10:00", "03-04"),
        event("moved", "purchase", "03-04 20:00", "03-04"),
        event("moved", "purchase", "03-03 08:00", "03-05"),
        event("timeless", "page_view", None),
        event(None, "page_view", "03-02 10:00", "03-02"),
        event(None, "page_view", "03-04 10:00", "03-04"),
    ]
    return events
