SELECT snapshot_date, record.* FROM records WHERE snapshot_date = (SELECT max(snapshot_date) FROM calendar)
