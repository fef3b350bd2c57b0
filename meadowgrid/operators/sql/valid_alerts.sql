SELECT * EXCLUDE (status) FROM checked_alerts WHERE status = 'ok'
