SELECT * FROM link_cursors
