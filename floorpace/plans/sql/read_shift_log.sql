-- Shift-log lines that carry a day, untouched.
SELECT day, flow, client, pallets, received_by, dispatched_by FROM shift_log WHERE day IS NOT NULL
