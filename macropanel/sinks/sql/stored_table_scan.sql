SELECT * FROM stored_panel
