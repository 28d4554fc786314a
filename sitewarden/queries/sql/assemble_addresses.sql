SELECT activity_nr, address, address_key FROM addressed_inspection
