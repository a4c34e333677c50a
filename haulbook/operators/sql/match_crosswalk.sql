SELECT record_id, tank_id, match_count, net_barrels FROM ${mapped_batch}
