WITH {vision_base}
SELECT dataset, split, stem, line_no, class_id, x_center, y_center, box_w, box_h FROM boxes
