SELECT record_id, standard_date, state_date FROM ${typed_tickets}
